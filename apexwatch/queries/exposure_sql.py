"""DuckDB SQL equivalents of the ``exposure`` queries."""

from apexwatch.queries.feeds_sql import DAY, clean, with_apex
from apexwatch.queries.history_sql import DOMAIN_RECORDS
from apexwatch.queries.lookups_sql import DNS_OBSERVATIONS
from apexwatch.queries.snapshots_sql import LOAD_APEX_LIST
from apexwatch.queries.zones_sql import ZONE_SHORT_FORM_RECORDS

_DEPENDENCIES = f"""
SELECT *, last_seen = max(last_seen) OVER (PARTITION BY apex) AS is_current FROM (
    SELECT lower(apex) AS apex, query_type, lower(response) AS target, min(observed_date) AS first_seen,
           max(observed_date) AS last_seen
    FROM ({DOMAIN_RECORDS}) WHERE query_type IN ('NS', 'MX', 'CNAME') GROUP BY ALL)"""

_ZONE_OWNERS = " UNION ".join(
    f"""SELECT tld, snapshot_date, owner FROM ({ZONE_SHORT_FORM_RECORDS.replace("zone_lines", table)})
        JOIN {table} USING (file_id, line_no) WHERE response <> ''"""
    for table in ("zone_lines", "provider_zone_lines")
)

DANGLING_DEPENDENCIES = f"""
WITH listed AS (
    SELECT tld, snapshot_date, apex, true AS in_zone FROM ({with_apex(_ZONE_OWNERS, "owner")}) WHERE apex <> ''
    UNION SELECT tld, snapshot_date, apex, false FROM ({LOAD_APEX_LIST})),
delegated AS (
    FROM listed WHERE snapshot_date <= {DAY}
    QUALIFY in_zone AND snapshot_date = max(snapshot_date) OVER (PARTITION BY tld))
SELECT apex, query_type, target, target_apex, first_seen, last_seen, is_current,
       answers IS NOT NULL AS still_resolves, is_current AND NOT still_resolves AS claimable
FROM ({with_apex(_DEPENDENCIES, "target", "target_apex")})
LEFT JOIN (SELECT apex AS target_apex, count(*) AS answers FROM ({DNS_OBSERVATIONS})
           WHERE observed_date > {DAY} - 7 GROUP BY ALL) USING (target_apex)
WHERE target_apex NOT IN ('', apex) AND split_part(target_apex, '.', -1) IN (SELECT tld FROM delegated)
  AND target_apex NOT IN (SELECT d.apex FROM delegated AS d WHERE tld = split_part(d.apex, '.', -1))"""

_OWN_RECORDS = f"SELECT * REPLACE (lower(apex) AS apex) FROM ({DOMAIN_RECORDS}) AS r WHERE query_name = r.apex"

MAIL_POLICY_AUDIT = f"""
WITH own AS (
    SELECT *, string_split(lower(trim(replace(response, '" "', ''), '"')), ' ') AS terms FROM ({_OWN_RECORDS})),
asked AS (
    SELECT {clean("query_name")} AS apex, query_type, data_date FROM dns_measurements
    UNION SELECT apex, query_type, observed_date FROM own),
last_asked AS (
    SELECT apex, max(data_date) FILTER (query_type = 'TXT') AS text_day,
           max(data_date) FILTER (query_type = 'MX') AS mail_day
    FROM asked GROUP BY apex),
domains AS (
    SELECT apex, text_day AS observed_date,
           bool_or(query_type = 'MX' AND own.observed_date = mail_day) FILTER (mail_day IS NOT NULL) AS takes_mail,
           list(DISTINCT terms)
               FILTER (query_type = 'TXT' AND terms[1] = 'v=spf1' AND own.observed_date = text_day) AS spf
    FROM own JOIN last_asked USING (apex) GROUP BY apex, text_day),
endings AS (SELECT *, [t FOR t IN spf[1] IF t IN ('-all', '~all', '?all', '+all', 'all')][1] AS ending FROM domains)
SELECT apex, observed_date, takes_mail,
       CASE WHEN observed_date IS NULL THEN 'unknown' WHEN spf IS NULL THEN 'none' WHEN len(spf) > 1 THEN 'conflicting'
            WHEN ending = '-all' THEN 'fail' WHEN ending = '~all' THEN 'softfail'
            WHEN ending IN ('+all', 'all') THEN 'pass'
            WHEN ending IS NULL AND len([t FOR t IN spf[1] IF t LIKE 'redirect=%']) > 0 THEN 'redirect'
            ELSE 'neutral' END AS spf_policy,
       CASE WHEN spf_policy <> 'unknown' THEN spf_policy IN ('none', 'conflicting', 'pass', 'neutral') END AS spoofable
FROM endings"""

DNSSEC_CHAIN_BREAKS = f"""
WITH days AS (
    SELECT apex, observed_date, list(DISTINCT query_type) FILTER (query_type IN ('DS', 'DNSKEY')) AS halves,
           observed_date = max(observed_date) OVER (PARTITION BY apex) AS is_last
    FROM ({_OWN_RECORDS}) GROUP BY apex, observed_date)
SELECT apex, CASE halves[1] WHEN 'DS' THEN 'missing_key' ELSE 'unanchored' END AS problem,
       min(observed_date) AS first_seen, max(observed_date) AS last_seen, count(*) AS days,
       bool_or(is_last) AS is_current
FROM days WHERE len(halves) = 1 GROUP BY ALL"""
