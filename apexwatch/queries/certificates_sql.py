"""DuckDB SQL equivalents of the ``certificates`` queries."""

from apexwatch.queries.feeds_sql import (
    CONNECTED_COMPONENTS,
    DAY,
    clean,
    utc_day,
    with_apex,
)
from apexwatch.queries.snapshots_sql import CURRENT_CORPUS

_NAMES = rf"""
SELECT regexp_replace({clean("n.dns_name")}, '^\*\.', '') AS fqdn, {utc_day("observed_at")} AS observed_date,
       ct_log_source, cert_index, starts_with({clean("n.dns_name")}, '*.')::INT AS has_wildcard,
       coalesce(n.resolved_ip4, 0) AS resolved_ip4, coalesce(n.resolved_ip6, '') AS resolved_ip6,
       coalesce(n.asn, 0) AS asn, coalesce(n.country, '') AS country,
       coalesce(n.dnssec_ad, false)::INT AS dnssec_ad, coalesce(n.ttl, 0) AS ttl, observed_at
FROM (SELECT *, unnest(dns_names) AS n FROM (SELECT DISTINCT * FROM ct_certificates))
WHERE fqdn <> ''"""

TIMESTAMPED_OBSERVATIONS = (
    f"SELECT fqdn, apex, * EXCLUDE (fqdn, apex) FROM ({with_apex(_NAMES, 'fqdn')})"
)

CT_OBSERVATIONS = f"SELECT * EXCLUDE (observed_at) FROM ({TIMESTAMPED_OBSERVATIONS})"

CT_DAILY_ROLLUP = f"""
SELECT apex, observed_date, count(DISTINCT fqdn) AS fqdn_count, count(DISTINCT asn) AS asn_count,
       count(DISTINCT country) AS country_count, count(DISTINCT resolved_ip4) AS ip4_count,
       max(has_wildcard) AS has_wildcard, count(*) AS observations, avg(dnssec_ad) AS dnssec_ratio
FROM ({CT_OBSERVATIONS}) GROUP BY ALL"""

CT_LOG_GAPS = """
SELECT ct_log_source, cert_index + 1 AS gap_start,
       lead(cert_index) OVER (PARTITION BY ct_log_source ORDER BY cert_index) - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_entries
FROM ct_certificates QUALIFY missing_entries > 0"""

CERTIFICATE_CLUSTERS = f"""
WITH RECURSIVE certified AS MATERIALIZED (
    FROM (SELECT DISTINCT ct_log_source, cert_index, apex FROM ({CT_OBSERVATIONS}) WHERE apex <> '')
    QUALIFY count(*) OVER (PARTITION BY ct_log_source, cert_index) BETWEEN 2 AND 50),
domains AS (SELECT DISTINCT apex FROM certified),
neighbours AS MATERIALIZED (
    SELECT DISTINCT a.apex, b.apex AS other FROM certified AS a JOIN certified AS b USING (ct_log_source, cert_index)),
{CONNECTED_COMPONENTS}"""

CT_AGGREGATES_PUBLISH = f"""
SELECT tld, document.fqdn, count(DISTINCT seen.fqdn) AS ct_names, count(DISTINCT asn) AS ct_asns,
       count(DISTINCT country) AS ct_countries, count(DISTINCT resolved_ip4) AS ct_ip4s,
       min(observed_date) AS ct_first_seen, max(observed_date) AS ct_last_seen,
       max(has_wildcard) = 1 AS ct_wildcard, avg(dnssec_ad) AS ct_dnssec_ratio
FROM ({CURRENT_CORPUS}) AS document
JOIN ({CT_OBSERVATIONS}) AS seen ON document.fqdn = apex AND tld = split_part(apex, '.', -1)
GROUP BY ALL"""

CT_ARCHIVE_AND_SCAN = f"""
SELECT observed_date, ct_log_source, CASE WHEN observed_date < {DAY} THEN 'archive' ELSE 'hot' END AS tier,
       count(*) AS observations, count(DISTINCT fqdn) AS names, count(DISTINCT apex) AS apexes
FROM ({CT_OBSERVATIONS}) GROUP BY ALL"""
