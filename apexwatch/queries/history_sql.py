"""DuckDB SQL equivalents of the ``history`` queries."""

from apexwatch.queries.feeds_sql import (
    DAY,
    profile_aggregates,
    parse_unsigned,
    with_apex,
)

REGISTERED_DOMAINS = with_apex(
    "SELECT DISTINCT rtrim(query_name, '.') AS name FROM dns_measurements", "name"
)

_UNIFIED_MEASUREMENTS = with_apex(
    f"""
SELECT rtrim(query_name, '.') AS query_name, response_type AS query_type,
       CASE response_type
           WHEN 'A' THEN ip4_address WHEN 'AAAA' THEN ip6_address WHEN 'TXT' THEN txt_text
           WHEN 'NS' THEN rtrim(ns_address, '.') WHEN 'MX' THEN rtrim(mx_address, '.')
           WHEN 'CNAME' THEN rtrim(cname_name, '.') WHEN 'DNAME' THEN rtrim(dname_name, '.')
           WHEN 'SOA' THEN rtrim(soa_mname, '.')
           WHEN 'DS' THEN coalesce(ds_key_tag, 0)::TEXT WHEN 'DNSKEY' THEN coalesce(dnskey_algorithm, 0)::TEXT
       END AS response,
       coalesce(response_ttl, 0) AS ttl, coalesce(country, '') AS country,
       coalesce({parse_unsigned("as_number", 4294967295)}, 0) AS asn, coalesce(as_full, '') AS asn_name,
       coalesce(ip_prefix, '') AS ip_prefix, basis, source, data_date AS observed_date
FROM dns_measurements""",
    "query_name",
)

NORMALIZE_DNS_RECORDS = (
    f"SELECT apex, * EXCLUDE (apex) FROM ({_UNIFIED_MEASUREMENTS}) WHERE response <> ''"
)

DOMAIN_RECORDS = f"SELECT * FROM ({NORMALIZE_DNS_RECORDS}) WHERE apex <> ''"

APEX_INFRASTRUCTURE = f"""
SELECT observed_date, basis, apex, {profile_aggregates("query_type")}
FROM ({NORMALIZE_DNS_RECORDS}) WHERE query_type IN ('A', 'AAAA', 'NS', 'MX', 'DS', 'DNSKEY')
GROUP BY observed_date, basis, apex"""

DNS_LOAD_AUDIT = f"""
SELECT basis, source, observed_date AS data_date, count(*) AS raw_rows,
       count(*) FILTER (response <> '') AS loaded_rows,
       count(*) FILTER (NOT wanted) AS dropped_type,
       count(*) FILTER (wanted AND coalesce(response, '') = '') AS dropped_empty,
       count(*) FILTER (response <> '' AND apex = '') AS no_apex,
       count(DISTINCT apex) FILTER (response <> '' AND apex <> '') AS apexes
FROM (SELECT *, coalesce(query_type, '')
                IN ('A', 'AAAA', 'NS', 'MX', 'CNAME', 'DNAME', 'TXT', 'SOA', 'DS', 'DNSKEY') AS wanted
      FROM ({_UNIFIED_MEASUREMENTS}))
GROUP BY ALL"""

_PUBLICATIONS = """
SELECT basis AS feed, source, data_date, count(*) AS row_count FROM dns_measurements GROUP BY ALL
UNION ALL
SELECT 'list', tld, list_date, count(*) FROM apex_list_lines GROUP BY ALL"""

LATEST_PARTITION_ASOF = f"""
SELECT target_date, feed, source, data_date, (target_date - data_date)::INT AS age_days, row_count
FROM (SELECT DATE '2026-05-18' + range::INT AS target_date FROM range(14))
JOIN ({_PUBLICATIONS}) ON data_date BETWEEN target_date - 6 AND target_date
QUALIFY data_date = max(data_date) OVER (PARTITION BY target_date, feed, source)"""

FEED_COVERAGE = f"""
SELECT feed, source, max(data_date) AS latest_date, count(*) AS days, sum(row_count)::BIGINT AS row_count,
       bool_or(data_date BETWEEN {DAY} - 6 AND {DAY}) AS loadable
FROM ({_PUBLICATIONS})
WHERE feed <> 'list' OR data_date BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
GROUP BY ALL"""

FEED_VOLUME_CHECK = f"""
SELECT *, median(row_count) OVER (PARTITION BY feed, source ORDER BY data_date
                                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN 'first' WHEN 1.5 * row_count <= usual_rows THEN 'drop'
            WHEN row_count >= 1.5 * usual_rows THEN 'surge' ELSE 'normal' END AS volume
FROM ({_PUBLICATIONS})"""

LOAD_ROW_COUNTS = f"SELECT observed_date, basis, count(*) AS records FROM ({NORMALIZE_DNS_RECORDS}) GROUP BY ALL"


def latest_state(records_query: str) -> str:
    return f"""
SELECT apex, query_type, response, ttl, source, observed_date AS last_seen FROM ({records_query})
QUALIFY row_number() OVER (PARTITION BY apex, query_type, response
                           ORDER BY observed_date DESC, ttl DESC, source DESC) = 1"""


DNS_DAY_ROLLUP = latest_state(
    f"SELECT * FROM ({NORMALIZE_DNS_RECORDS}) WHERE observed_date = {DAY}"
)

DNS_CURRENT_UPSERT = latest_state(NORMALIZE_DNS_RECORDS)

RETAIN_HISTORY = f"""
SELECT observed_date, basis, source, count(*) AS records, observed_date + 180 AS expires_on
FROM ({NORMALIZE_DNS_RECORDS}) WHERE observed_date + 180 > {DAY} GROUP BY ALL"""

LOAD_SUMMARY = f"""
WITH history AS ({NORMALIZE_DNS_RECORDS}), latest AS (SELECT DISTINCT apex, query_type, response FROM history)
SELECT source, count(*) AS records,
       (SELECT count(*) FROM latest WHERE ends_with(latest.apex, '.' || source)) AS current_rows,
       count(*) FILTER (query_type = 'A') AS a_records, count(DISTINCT asn) FILTER (asn > 0) AS distinct_asns
FROM history GROUP BY source HAVING bool_or(basis = 'zonefile')"""

DNS_HISTORY_TIMELINE = f"""
WITH seen AS (SELECT DISTINCT apex, query_type, response, observed_date FROM ({DOMAIN_RECORDS})),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY apex ORDER BY observed_date)
              - row_number() OVER (record ORDER BY observed_date) AS run,
           min(observed_date) OVER record AS first_seen, max(observed_date) OVER record AS last_seen,
           max(observed_date) OVER (PARTITION BY apex) AS last_measured
    FROM seen WINDOW record AS (PARTITION BY apex, query_type, response))
SELECT apex, query_type, response, min(observed_date) AS run_start, max(observed_date) AS run_end,
       count(*) AS run_days, first_seen, last_seen, max(observed_date) = last_measured AS is_current
FROM numbered GROUP BY apex, query_type, response, run, first_seen, last_seen, last_measured"""

INFRASTRUCTURE_CHANGES = f"""
WITH sets AS (
    SELECT lower(apex) AS apex, query_type, observed_date, list_sort(list(DISTINCT lower(response))) AS later
    FROM ({DOMAIN_RECORDS}) WHERE query_type IN ('A', 'NS', 'MX') GROUP BY ALL),
compared AS (
    SELECT *, lag(observed_date) OVER days AS previous_date, lag(later) OVER days AS earlier
    FROM sets WINDOW days AS (PARTITION BY apex, query_type ORDER BY observed_date))
SELECT apex, query_type, observed_date, previous_date,
       coalesce(array_to_string([r FOR r IN later IF NOT list_contains(earlier, r)], ','), '') AS added,
       coalesce(array_to_string([r FOR r IN earlier IF NOT list_contains(later, r)], ','), '') AS removed,
       NOT list_has_any(earlier, later) AS full_move
FROM compared WHERE earlier <> later"""
