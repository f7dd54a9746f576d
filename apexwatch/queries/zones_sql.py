"""DuckDB SQL equivalents of the ``zones`` queries."""

from apexwatch.queries.feeds_sql import (
    DAY,
    clean,
    profile_aggregates,
    parse_unsigned,
    with_apex,
    with_name_features,
)
from apexwatch.queries.history_sql import DOMAIN_RECORDS

_FIELDS = r"SELECT *, regexp_extract_all(line, '[^ \t]+') AS f FROM zone_lines"
_MAX_TTL = 2147483647

_RECORD_LINES = f"""
SELECT file_id, line_no, tld, snapshot_date, {clean("f[1]")} AS owner, try_cast(f[2] AS INT) AS ttl,
       upper(f[4]) AS record_type,
       CASE WHEN record_type IN ('NS', 'MX', 'CNAME') THEN {clean("f[-1]")}
            ELSE array_to_string(f[5:], ' ') END AS response
FROM ({_FIELDS})
WHERE line[1] NOT IN (' ', chr(9), ';', '$') AND len(f) >= 5 AND f[1] LIKE '%.'
  AND {parse_unsigned("f[2]", _MAX_TTL)} IS NOT NULL AND upper(f[3]) = 'IN'"""

LOAD_ZONE_RECORDS = f"""
SELECT file_id, line_no, tld, snapshot_date, owner, apex, ttl, record_type, response
FROM ({with_apex(_RECORD_LINES, "owner")})"""


def _to_absolute_name(name: str) -> str:
    return f"CASE WHEN {name} = '@' THEN origin WHEN {name} LIKE '%.' THEN {name} ELSE {name} || '.' || origin END"


ZONE_SHORT_FORM_RECORDS = f"""
WITH settings AS (
    SELECT *, line[1] IN (' ', chr(9)) AS inherits,
           coalesce(last_value(CASE WHEN line[1] = '$' AND f[1] = '$ORIGIN' THEN f[2] END IGNORE NULLS)
                    OVER so_far, tld) AS origin,
           coalesce(last_value(CASE WHEN line[1] = '$' AND f[1] = '$TTL' THEN {parse_unsigned("f[2]", _MAX_TTL)} END
                               IGNORE NULLS) OVER so_far, 0) AS default_ttl
    FROM ({_FIELDS}) WHERE len(f) > 0 AND line[1] <> ';'
    WINDOW so_far AS (PARTITION BY file_id ORDER BY line_no)),
owned AS (
    SELECT *, CASE WHEN inherits THEN f ELSE f[2:] END AS after_owner,
           last_value(CASE WHEN NOT inherits THEN {_to_absolute_name("f[1]")} END IGNORE NULLS)
               OVER (PARTITION BY file_id ORDER BY line_no) AS full_owner
    FROM settings WHERE line[1] <> '$'),
timed AS (
    SELECT *, {parse_unsigned("after_owner[1]", _MAX_TTL)} AS own_ttl,
           CASE WHEN own_ttl IS NULL THEN after_owner ELSE after_owner[2:] END AS after_ttl
    FROM owned),
typed AS (SELECT *, CASE WHEN upper(after_ttl[1]) = 'IN' THEN after_ttl[2:] ELSE after_ttl END AS rest FROM timed)
SELECT file_id, line_no, {clean("full_owner")} AS owner, coalesce(own_ttl, default_ttl)::INT AS ttl,
       upper(rest[1]) AS record_type,
       CASE WHEN record_type IN ('NS', 'MX') THEN {clean(_to_absolute_name("rest[-1]"))}
            ELSE array_to_string(rest[2:], ' ') END AS response
FROM typed
WHERE full_owner IS NOT NULL AND len(rest) > 1 AND record_type IN ('A', 'AAAA', 'NS', 'MX', 'DS', 'DNSKEY')"""

ZONE_APEX_ROLLUP = f"""
SELECT * EXCLUDE (has_dnssec, record_count), has_dnssec, record_count FROM (
    SELECT tld, snapshot_date, apex, {profile_aggregates("record_type")},
           coalesce(min(ttl) FILTER (record_type = 'NS'), 0) AS ns_ttl
    FROM ({LOAD_ZONE_RECORDS})
    WHERE record_type IN ('A', 'AAAA', 'NS', 'MX', 'DS', 'DNSKEY') AND apex <> '' AND response <> ''
    GROUP BY tld, snapshot_date, apex)"""

ZONE_CORPUS_DAILY_BUILD = f"""
WITH delegations AS (SELECT * RENAME (apex AS fqdn) FROM ({ZONE_APEX_ROLLUP})),
earlier AS (
    SELECT tld, fqdn FROM delegations WHERE snapshot_date < {DAY}
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY tld))
SELECT tld, fqdn, label, collapsed, label_len, digit_ratio, nameservers, ns_apex, a_records, has_dnssec, ns_ttl,
       record_count,
       tld IN (SELECT tld FROM earlier)
           AND NOT EXISTS (FROM earlier WHERE earlier.tld = today.tld AND earlier.fqdn = today.fqdn) AS is_new,
       snapshot_date
FROM ({with_name_features(f"FROM delegations WHERE snapshot_date = {DAY}")}) AS today"""

DELEGATION_MISMATCH = f"""
WITH delegated AS (
    SELECT apex, snapshot_date AS observed_date, list_sort(list(DISTINCT response)) AS in_zone
    FROM ({LOAD_ZONE_RECORDS}) WHERE record_type = 'NS' AND owner = apex AND apex <> '' AND response <> ''
    GROUP BY ALL),
answered AS (
    SELECT lower(apex) AS apex, observed_date, list_sort(list(DISTINCT lower(response))) AS measured
    FROM ({DOMAIN_RECORDS}) AS r WHERE query_type = 'NS' AND query_name = r.apex GROUP BY ALL)
SELECT apex, observed_date,
       coalesce(array_to_string([h FOR h IN in_zone IF NOT list_contains(measured, h)], ','), '') AS only_in_zone,
       coalesce(array_to_string([h FOR h IN measured IF NOT list_contains(in_zone, h)], ','), '') AS only_measured,
       len(list_intersect(in_zone, measured)) AS shared
FROM delegated JOIN answered USING (apex, observed_date) WHERE in_zone <> measured"""
