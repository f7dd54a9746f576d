"""DuckDB SQL equivalents of the ``corpus`` queries not covered by ``snapshots_sql``."""

from apexwatch.queries.certificates_sql import CT_OBSERVATIONS
from apexwatch.queries.feeds_sql import DAY, edit_distance, with_name_features
from apexwatch.queries.history_sql import APEX_INFRASTRUCTURE, NORMALIZE_DNS_RECORDS
from apexwatch.queries.lookups_sql import RANKING_DAILY_INGEST
from apexwatch.queries.snapshots_sql import (
    CURRENT_CORPUS,
    LOAD_APEX_LIST,
    SNAPSHOT_DIFF,
)
from apexwatch.queries.streams_sql import REGISTRATIONS

DOMAIN_FEATURES = with_name_features(
    f"SELECT DISTINCT tld, apex AS fqdn FROM ({LOAD_APEX_LIST})"
)

_LATEST_LISTS = f"""
SELECT DISTINCT tld, apex AS fqdn FROM ({LOAD_APEX_LIST})
JOIN (SELECT tld, max(list_date) AS snapshot_date FROM apex_list_lines
      WHERE list_date BETWEEN {DAY} - 6 AND {DAY} GROUP BY tld) USING (tld, snapshot_date)"""

CCTLD_CORPUS_WEEKLY_BUILD = f"""
SELECT *, '' AS ns_apex, false AS has_dnssec, 0 AS ns_ttl, 0::BIGINT AS record_count, 0::DOUBLE AS risk_score,
       'clean' AS risk_band, false AS is_new, {DAY} AS snapshot_date
FROM ({with_name_features(_LATEST_LISTS)})"""

_REPORT_DAY_PROFILES = f"FROM ({APEX_INFRASTRUCTURE}) WHERE observed_date = {DAY}"
_APEX_JOIN_CONDITION = "fqdn = apex AND tld = split_part(apex, '.', -1)"

ENRICH_DOMAINS = f"""
WITH corpus AS ({CURRENT_CORPUS}),
versions AS (
    SELECT *, index_date AS snapshot_date, 0 AS step FROM corpus
    UNION ALL BY NAME
    SELECT tld, fqdn, index_date, is_new, profiles.*, observed_date AS snapshot_date,
           list_position(['toplist', 'zonefile'], basis) AS step
    FROM corpus JOIN ({_REPORT_DAY_PROFILES}) AS profiles ON {_APEX_JOIN_CONDITION})
SELECT tld, fqdn, index_date, is_new, a_records, aaaa_records, nameservers, mx_records, ns_apex, has_dnssec,
       record_count, snapshot_date
FROM versions QUALIFY step = max(step) OVER (PARTITION BY tld, fqdn)"""

_MATCHED_PROFILES = f"""
SELECT basis, apex, profiles.record_count, fqdn IS NOT NULL AS updated
FROM ({_REPORT_DAY_PROFILES}) AS profiles LEFT JOIN ({CURRENT_CORPUS}) ON {_APEX_JOIN_CONDITION}"""

ENRICHMENT_COVERAGE = f"""
SELECT basis, split_part(apex, '.', -1) AS tld, count(*) AS profiles,
       count(*) FILTER (matched.updated) AS updated, count(*) FILTER (NOT matched.updated) AS skipped
FROM ({_MATCHED_PROFILES}) AS matched GROUP BY ALL"""

CAPPED_ENRICHMENT = f"""
SELECT apex, record_count, updated FROM ({_MATCHED_PROFILES}) WHERE basis = 'zonefile' ORDER BY apex LIMIT 100"""

CORPUS_STATS = f"""
SELECT tld, index_date, count(*) AS domains, count(*) FILTER (is_new) AS new_domains,
       count(*) FILTER (has_dnssec) AS signed_domains,
       count(*) FILTER (a_records <> '' OR aaaa_records <> '') AS resolving_domains,
       count(*) FILTER (mx_records <> '') AS mail_domains, avg(has_dnssec::INT) AS signed_share
FROM ({ENRICH_DOMAINS}) GROUP BY ALL"""

SEARCH_CORPUS = f"""
WITH enriched AS ({ENRICH_DOMAINS}),
hits AS (
    SELECT 'resolved' AS search_name, * FROM enriched WHERE tld = 'xa' AND a_records <> ''
    UNION ALL
    SELECT 'parked', * FROM enriched
    WHERE list_contains(string_split(nameservers, ','), 'ns1.parkvelo.example') AND NOT has_dnssec)
SELECT search_name, (row_number() OVER (PARTITION BY search_name ORDER BY fqdn, tld))::INT AS position,
       count(*) OVER (PARTITION BY search_name) AS total_hits, tld, fqdn, a_records, nameservers, ns_apex, has_dnssec
FROM hits QUALIFY position <= 100"""

SEARCH_NAMES = f"""
WITH compared AS (
    SELECT *, {edit_distance("label", "search_text")}::INT AS distance
    FROM (SELECT tld, fqdn, label, unnest(['zorvelbank', 'login', 'studio']) AS search_text FROM ({CURRENT_CORPUS})))
SELECT search_text, (row_number() OVER (PARTITION BY search_text ORDER BY distance, fqdn, tld))::INT AS position,
       tld, fqdn, distance
FROM compared WHERE contains(label, search_text) OR distance <= 2 QUALIFY position <= 50"""

NS_COHORTS = f"""
SELECT kind, cohort, count(*) AS domains, count(DISTINCT tld) AS tlds, count(*) FILTER (is_new) AS new_domains,
       count(*) FILTER (has_dnssec) AS signed_domains, min(fqdn) AS first_domain
FROM (SELECT *, unnest(['ns_set', 'ns_apex']) AS kind, unnest([nameservers, ns_apex]) AS cohort FROM ({ENRICH_DOMAINS}))
WHERE cohort <> '' GROUP BY ALL"""

NAME_SERIES_CAMPAIGNS = f"""
WITH members AS (
    SELECT *, count(nullif(ns_apex, '')) OVER (PARTITION BY collapsed, ns_apex) AS on_operator
    FROM ({with_name_features(ENRICH_DOMAINS)}))
SELECT collapsed, count(DISTINCT label) AS labels, count(*) AS domains, count(DISTINCT tld) AS tlds,
       count(*) FILTER (is_new) AS new_domains, first(ns_apex ORDER BY on_operator DESC, ns_apex) AS top_ns_apex,
       max(on_operator) AS top_ns_domains
FROM members GROUP BY collapsed HAVING count(DISTINCT label) >= 3"""

NEW_DOMAIN_TRIAGE = f"""
WITH changes AS ({SNAPSHOT_DIFF}),
added AS (SELECT tld, fqdn, min(index_date) AS added_on FROM changes WHERE change = 'added' GROUP BY ALL),
stays AS (
    SELECT tld, fqdn, added_on, min(index_date) FILTER (change = 'removed' AND index_date > added_on) AS removed_on
    FROM added JOIN changes USING (tld, fqdn) GROUP BY ALL),
resolved AS (
    SELECT lower(apex) AS name, min(observed_date) AS first_day FROM ({NORMALIZE_DNS_RECORDS})
    WHERE query_type IN ('A', 'AAAA') GROUP BY ALL),
certified AS (SELECT lower(apex) AS name, min(observed_date) AS first_day FROM ({CT_OBSERVATIONS}) GROUP BY ALL)
SELECT stays.*, (removed_on - added_on)::INT AS lifetime_days, (resolved.first_day - added_on)::INT AS days_to_address,
       (certified.first_day - added_on)::INT AS days_to_certificate
FROM stays LEFT JOIN resolved ON resolved.name = lower(fqdn) LEFT JOIN certified ON certified.name = lower(fqdn)"""

SUBDOMAIN_INVENTORY = f"""
WITH seen AS (
    SELECT lower(apex) AS apex, lower(fqdn) AS name, 'ct' AS origin FROM ({CT_OBSERVATIONS})
    UNION
    SELECT lower(apex), lower(query_name), 'dns' FROM ({NORMALIZE_DNS_RECORDS})),
subnames AS (
    SELECT apex, name, string_agg(origin, '+' ORDER BY origin) AS origins FROM seen
    WHERE apex NOT IN ('', name) GROUP BY ALL)
SELECT apex, count(*) AS subdomains, count(*) FILTER (origins = 'ct') AS ct_only,
       count(*) FILTER (origins = 'dns') AS dns_only, count(*) FILTER (origins = 'ct+dns') AS in_both,
       max(len(string_split(name, '.')) - len(string_split(apex, '.')))::INT AS max_depth,
       apex IN (SELECT lower(fqdn) FROM ({CURRENT_CORPUS})) AS in_corpus
FROM subnames GROUP BY apex"""

CONSOLIDATE_DOMAINS = f"""
WITH ranking AS ({RANKING_DAILY_INGEST})
SELECT tld, fqdn, index_date, best_rank, coalesce(certified, 0) AS ct_names, dns_first_seen, dns_last_seen,
       registered_at
FROM (SELECT *, fqdn AS apex FROM ({CURRENT_CORPUS}))
LEFT JOIN (SELECT apex, min(rank) AS best_rank FROM ranking
           WHERE observed_date = (SELECT max(observed_date) FROM ranking) GROUP BY apex) USING (apex)
LEFT JOIN (SELECT apex, count(DISTINCT fqdn) AS certified FROM ({CT_OBSERVATIONS}) GROUP BY apex) USING (apex)
LEFT JOIN (SELECT apex, min(observed_date) AS dns_first_seen, max(observed_date) AS dns_last_seen
           FROM ({NORMALIZE_DNS_RECORDS}) GROUP BY apex) USING (apex)
LEFT JOIN (SELECT apex, min(event_time) AS registered_at FROM ({REGISTRATIONS}) GROUP BY apex) USING (apex)"""
