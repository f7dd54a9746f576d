"""DuckDB SQL equivalents of the ``addresses`` queries."""

from apexwatch.queries.feeds_sql import (
    FLAGGED_DOMAINS,
    ip4,
    json_string,
    parse_unsigned,
)
from apexwatch.queries.history_sql import DOMAIN_RECORDS
from apexwatch.queries.lookups_sql import BULK_REVERSE_DNS_INGEST


def _date_or_epoch(column: str, fmt: str) -> str:
    parsed = f"try_strptime({column}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {column} THEN {parsed}::DATE ELSE DATE '1970-01-01' END"


def _ranges_to_cidrs_sql(ranges_sql: str) -> str:
    """Build SQL that splits each IP range into CIDRs by repeatedly taking the largest aligned block that fits."""
    return f"""
WITH RECURSIVE walk AS (
    SELECT *, range_start AS next_start, NULL::BIGINT AS bits FROM ({ranges_sql})
    UNION ALL
    SELECT * EXCLUDE (next_start, bits, step), next_start + (1::BIGINT << step), step
    FROM (SELECT *, list_max([b FOR b IN range(33) IF next_start & ((1::BIGINT << b) - 1) = 0
                              AND next_start + (1::BIGINT << b) - 1 <= range_end]) AS step
          FROM walk WHERE next_start <= range_end))
SELECT next_start - (1::BIGINT << bits) AS prefix_start, next_start - 1 AS prefix_end, (32 - bits)::INT AS prefix_len,
       * EXCLUDE (range_start, range_end, next_start, bits)
FROM walk WHERE bits IS NOT NULL"""


LOAD_RIR_DELEGATIONS = f"""
SELECT registry AS source, file_date, {ip4("f[4]")} AS range_start,
       range_start + {parse_unsigned("f[5]", 4294967296)} - 1 AS range_end, f[2] AS country, coalesce(f[8], '') AS org,
       f[7] AS status, {_date_or_epoch("f[6]", "%Y%m%d")} AS last_modified
FROM (SELECT *, string_split(line, '|') AS f FROM registry_lines WHERE feed = 'delegated' AND line NOT LIKE '#%')
WHERE f[3] = 'ipv4' AND status IN ('allocated', 'assigned') AND range_end BETWEEN range_start AND 4294967295"""

RANGES_TO_CIDRS = _ranges_to_cidrs_sql(LOAD_RIR_DELEGATIONS)

REGISTRY_DAILY_INGEST = f"""
SELECT prefix_start, prefix_end, prefix_len, country, org, source, last_modified FROM ({RANGES_TO_CIDRS})
QUALIFY row_number() OVER (PARTITION BY prefix_start, prefix_end
                           ORDER BY (last_modified, file_date, source, country, org) DESC) = 1"""

_WHOIS_FIELDS = (
    "start_address",
    "end_address",
    "netname",
    "country",
    "org",
    "last_modified",
)

_WHOIS_RANGES = f"""
SELECT registry AS source, file_date, {ip4("start_address")} AS range_start, {ip4("end_address")} AS range_end,
       coalesce(netname, '') AS netname, coalesce(country, '') AS country, coalesce(org, '') AS org,
       {_date_or_epoch("last_modified", "%Y-%m-%d")} AS last_modified
FROM (SELECT registry, file_date, {", ".join(f"{json_string('line', name)} AS {name}" for name in _WHOIS_FIELDS)}
      FROM registry_lines WHERE feed = 'whois')
WHERE range_start <= range_end"""

WHOIS_JSONL_INGEST = f"""
SELECT prefix_start, prefix_end, prefix_len, netname, country, org, source, last_modified
FROM ({_ranges_to_cidrs_sql(_WHOIS_RANGES)})
QUALIFY row_number() OVER (PARTITION BY prefix_start, prefix_end
                           ORDER BY (last_modified, file_date, source, netname, country, org) DESC) = 1"""

IP_TO_PREFIX = f"""
WITH addresses AS (
    SELECT ip, {ip4("ip")} AS ip4 FROM (SELECT ip4_address AS ip FROM dns_measurements UNION SELECT ip FROM ptr_answers)
    WHERE ip4 IS NOT NULL),
blocks AS (
    SELECT 'delegated' AS feed, * FROM ({REGISTRY_DAILY_INGEST})
    UNION ALL BY NAME
    SELECT 'whois' AS feed, * FROM ({WHOIS_JSONL_INGEST}))
SELECT ip, ip4, count(feed) OVER (PARTITION BY ip) AS covering_blocks,
       feed, prefix_start, prefix_len, country, org, source
FROM addresses LEFT JOIN blocks ON ip4 BETWEEN prefix_start AND prefix_end
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY prefix_len DESC, feed = 'whois' DESC) = 1"""

PREFIX_OVERLAPS = f"""
SELECT d.prefix_start AS delegated_start, d.prefix_len AS delegated_len,
       w.prefix_start AS whois_start, w.prefix_len AS whois_len,
       CASE WHEN w.prefix_len = d.prefix_len THEN 'equal'
            WHEN w.prefix_len > d.prefix_len THEN 'whois_inside' ELSE 'whois_covers' END AS relation,
       least(d.prefix_end, w.prefix_end) - greatest(d.prefix_start, w.prefix_start) + 1 AS shared_addresses,
       d.country <> '' AND w.country <> '' AND d.country <> w.country AS country_differs
FROM ({REGISTRY_DAILY_INGEST}) AS d
JOIN ({WHOIS_JSONL_INGEST}) AS w ON d.prefix_start <= w.prefix_end AND w.prefix_start <= d.prefix_end"""

ADDRESS_PROFILE = f"""
SELECT ip, count(DISTINCT apex) AS domains, min(observed_date) AS first_seen, max(observed_date) AS last_seen,
       located.country AS registry_country, org AS registry_org, ptr,
       coalesce(bool_or(lower(query_name) = ptr), false) AS forward_confirmed
FROM ({DOMAIN_RECORDS}) JOIN ({IP_TO_PREFIX}) AS located ON query_type = 'A' AND response = ip
LEFT JOIN (SELECT ip4, arg_max(ptr, observed_date) AS ptr FROM ({BULK_REVERSE_DNS_INGEST}) GROUP BY ip4) USING (ip4)
GROUP BY ip, located.country, org, ptr"""

_ADDRESS_RECORDS = f"FROM ({DOMAIN_RECORDS}) WHERE query_type IN ('A', 'AAAA')"

PREFIX_POPULARITY_WEEKLY = f"""
WITH weekly AS (
    SELECT date_trunc('week', observed_date)::DATE AS week_start, ip_prefix, count(DISTINCT apex) AS domains,
           count(DISTINCT response) AS addresses
    FROM ({_ADDRESS_RECORDS}) WHERE ip_prefix <> '' GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY domains DESC) AS rank FROM weekly)
SELECT ranked.*, earlier.rank AS previous_rank
FROM ranked LEFT JOIN ranked AS earlier
  ON earlier.ip_prefix = ranked.ip_prefix AND earlier.week_start = ranked.week_start - 7"""

HOSTING_ABUSE_BY_PREFIX = f"""
WITH hosted AS (
    SELECT DISTINCT ip_prefix, lower(apex) AS name, (lower(apex) IN ({FLAGGED_DOMAINS}))::INT AS flagged
    FROM ({_ADDRESS_RECORDS}) WHERE ip_prefix <> '')
SELECT ip_prefix, count(*) AS domains, sum(flagged)::BIGINT AS flagged_domains, avg(flagged) AS abuse_share,
       abuse_share / (SELECT nullif(avg(flagged), 0) FROM (SELECT DISTINCT name, flagged FROM hosted)) AS lift
FROM hosted GROUP BY ip_prefix"""

HOSTING_BY_NETWORK = f"""
SELECT CASE grouping(r.country, r.asn) WHEN 0 THEN 'network' WHEN 1 THEN 'country' ELSE 'all' END AS scope,
       coalesce(r.country, '*') AS country, coalesce(r.asn, -1) AS asn,
       count(DISTINCT apex) AS domains, count(DISTINCT response) AS addresses, count(*) AS records
FROM ({_ADDRESS_RECORDS}) AS r GROUP BY ROLLUP (r.country, r.asn)"""

FAST_FLUX_CANDIDATES = f"""
WITH short_lived AS (FROM ({DOMAIN_RECORDS}) WHERE query_type = 'A' AND ttl BETWEEN 1 AND 300)
SELECT days.*, count(DISTINCT response) AS addresses, count(DISTINCT asn) FILTER (asn > 0) AS networks,
       count(DISTINCT seen.observed_date) AS active_days, min(ttl) AS min_ttl
FROM (SELECT DISTINCT apex, observed_date FROM short_lived) AS days
JOIN short_lived AS seen ON seen.apex = days.apex AND days.observed_date - seen.observed_date BETWEEN 0 AND 6
GROUP BY days.apex, days.observed_date HAVING addresses >= 10 AND networks >= 3"""
