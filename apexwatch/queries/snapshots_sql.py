"""DuckDB SQL equivalents of the ``snapshots`` queries."""

from apexwatch.queries.feeds_sql import DAY
from apexwatch.queries.zones_sql import ZONE_APEX_ROLLUP

# Patterns over hex-encoded UTF-8 that match a valid character or the longest prefix of a truncated one.
_CONTINUATION_BYTE = "(?:[89AB].)"
_THREE_BYTE_START = f"(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_START = f"(?:F0[9AB].|F[123]{_CONTINUATION_BYTE}|F48.)"
_UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_SEQUENCE = f"{_FOUR_BYTE_START}{_CONTINUATION_BYTE}?|{_THREE_BYTE_START}|.."
_WHITESPACE = r"[\t-\r\x{85}\pZ]"

LOAD_APEX_LIST = f"""
SELECT regexp_replace(decode(unhex(array_to_string(repaired, ''))),
                      '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g') AS apex,
       tld, list_date AS snapshot_date
FROM (SELECT *, [CASE WHEN regexp_full_match(unit, '{_UTF8_CHARACTER}') THEN unit ELSE 'EFBFBD' END
                 FOR unit IN regexp_extract_all(hex(line), '{_UTF8_CHARACTER}|{_INVALID_SEQUENCE}')] AS repaired
      FROM apex_list_lines)
WHERE apex <> ''"""

SNAPSHOT_DOCUMENTS = f"""
WITH both_feeds AS (
    SELECT tld, apex AS fqdn, 'zone' AS feed, snapshot_date AS index_date,
           a_records, aaaa_records, nameservers, mx_records, ns_apex, has_dnssec, record_count
    FROM ({ZONE_APEX_ROLLUP})
    UNION
    SELECT tld, apex, 'list', snapshot_date, '', '', '', '', '', false, 0 FROM ({LOAD_APEX_LIST}))
SELECT * FROM both_feeds QUALIFY feed = 'zone' OR NOT bool_or(feed = 'zone') OVER (PARTITION BY tld, index_date)"""

_WITH_CALENDAR = f"""
WITH snapshots AS ({SNAPSHOT_DOCUMENTS}),
calendar AS (
    SELECT *, lag(index_date) OVER (PARTITION BY tld ORDER BY index_date) AS previous_date
    FROM (SELECT DISTINCT tld, index_date FROM snapshots))"""

CURRENT_CORPUS = f"""{_WITH_CALENDAR},
newest AS (FROM calendar WHERE index_date <= {DAY} QUALIFY index_date = max(index_date) OVER (PARTITION BY tld))
SELECT tld, fqdn, feed, index_date, lower(split_part(fqdn, '.', 1)) AS label,
       a_records, aaaa_records, nameservers, mx_records, ns_apex, has_dnssec, record_count,
       feed = 'zone' AND previous_date IS NOT NULL AND NOT EXISTS (
           FROM snapshots AS earlier
           WHERE earlier.tld = latest.tld AND earlier.fqdn = latest.fqdn
             AND earlier.index_date = previous_date) AS is_new
FROM snapshots AS latest JOIN newest USING (tld, index_date)"""

SNAPSHOT_DIFF = f"""{_WITH_CALENDAR}
SELECT calendar.tld, calendar.index_date, fqdn,
       CASE WHEN min(snapshots.index_date) = previous_date THEN 'removed' ELSE 'added' END AS change, previous_date
FROM calendar JOIN snapshots
  ON snapshots.tld = calendar.tld AND snapshots.index_date BETWEEN previous_date AND calendar.index_date
GROUP BY calendar.tld, calendar.index_date, fqdn, previous_date HAVING count(*) = 1"""

RETURNED_DOMAINS = f"""{_WITH_CALENDAR},
listings AS (
    SELECT tld, fqdn, index_date AS returned_on, previous_date AS day_before, ns_apex AS operator_after,
           lag(index_date) OVER in_order AS last_listed, lag(ns_apex) OVER in_order AS operator_before
    FROM snapshots JOIN calendar USING (tld, index_date)
    WINDOW in_order AS (PARTITION BY tld, fqdn ORDER BY index_date))
SELECT listings.tld, fqdn, index_date AS removed_on, returned_on, (returned_on - index_date)::INT AS days_absent,
       operator_before, operator_after,
       CASE WHEN '' NOT IN (operator_before, operator_after) THEN operator_before <> operator_after END
           AS operator_changed
FROM listings JOIN calendar ON calendar.tld = listings.tld AND previous_date = last_listed
WHERE last_listed < day_before"""

RETAIN_SNAPSHOTS = f"""
SELECT tld, index_date, count(*) AS documents,
       (row_number() OVER (PARTITION BY tld ORDER BY index_date DESC))::INT AS recency
FROM ({SNAPSHOT_DOCUMENTS}) GROUP BY tld, index_date QUALIFY recency <= 7"""
