"""DuckDB SQL equivalents of the ``pivots`` queries."""

from apexwatch.queries.feeds_sql import (
    CONNECTED_COMPONENTS,
    DAY,
    FLAGGED_DOMAINS,
    clean,
    joined,
    with_apex,
)
from apexwatch.queries.history_sql import DOMAIN_RECORDS, NORMALIZE_DNS_RECORDS
from apexwatch.queries.lookups_sql import DNS_OBSERVATIONS

PIVOT_DOMAINS = f"""
SELECT query_type, response, apex, min(observed_date) AS first_seen, max(observed_date) AS last_seen,
       count(*) AS records, count(DISTINCT query_name) AS query_names
FROM ({DOMAIN_RECORDS})
WHERE query_type || ' ' || response IN ('A 10.20.0.10', 'NS ns1.parkvelo.example', 'MX mx1.zinamail.example')
GROUP BY ALL"""

PIVOT_FROM_FLAGGED = f"""
WITH seen AS (
    SELECT DISTINCT query_type, response, apex, observed_date, lower(apex) IN ({FLAGGED_DOMAINS}) AS flagged
    FROM ({DOMAIN_RECORDS}) WHERE query_type IN ('A', 'AAAA', 'NS', 'MX')),
counted AS (
    SELECT *, count(DISTINCT apex) FILTER (flagged) OVER (PARTITION BY query_type, response) AS flagged_domains,
           count(DISTINCT apex) OVER (PARTITION BY query_type, response) AS host_domains,
           bool_or(flagged) OVER (PARTITION BY query_type, response, observed_date) AS shared
    FROM seen)
SELECT query_type, response, apex, flagged_domains, host_domains, count(*) FILTER (shared) AS shared_days
FROM counted WHERE NOT flagged AND flagged_domains > 0 GROUP BY ALL"""

TOP_SHARED_HOSTS = f"""
SELECT source, query_type,
       (row_number() OVER (PARTITION BY source, query_type ORDER BY count(*) DESC, response))::INT AS position,
       response, count(*) AS records, count(DISTINCT apex) AS domains
FROM ({NORMALIZE_DNS_RECORDS}) WHERE query_type IN ('A', 'NS', 'MX')
GROUP BY source, query_type, response QUALIFY position <= 5"""

_REPORT_DAY_HOSTS = f"""
SELECT lower(response) AS host, query_type AS host_type, count(DISTINCT apex) AS domains
FROM ({DOMAIN_RECORDS}) WHERE query_type IN ('NS', 'MX') AND observed_date = {DAY} GROUP BY ALL"""

INFRASTRUCTURE_HOSTS_INGEST = f"""
SELECT host, host_type, host_apex, domains, {joined("value", "record_type = 'A'")} AS a_records,
       {joined("value", "record_type = 'AAAA'")} AS aaaa_records
FROM ({with_apex(_REPORT_DAY_HOSTS, "host", "host_apex")})
LEFT JOIN ({DNS_OBSERVATIONS}) ON fqdn = host AND observed_date = {DAY}
GROUP BY ALL"""

_WITH_LINKS = f"""
WITH RECURSIVE all_links AS (
    SELECT DISTINCT lower(apex) AS apex, query_type || ' ' || lower(response) AS host
    FROM ({DOMAIN_RECORDS}) WHERE query_type IN ('A', 'NS', 'MX')),
links AS MATERIALIZED (FROM all_links QUALIFY count(*) OVER (PARTITION BY host) <= 50),
domains AS MATERIALIZED (SELECT DISTINCT apex, apex IN ({FLAGGED_DOMAINS}) AS is_seed FROM all_links),
neighbours AS MATERIALIZED (
    SELECT a.apex, b.apex AS other, count(*) AS shared_hosts
    FROM links AS a JOIN links AS b ON a.host = b.host AND a.apex <> b.apex GROUP BY ALL)"""

RELATED_DOMAINS = f"""{_WITH_LINKS},
totals AS (SELECT apex, count(*) AS hosts FROM links GROUP BY apex),
scored AS (
    SELECT n.*, shared_hosts / (a.hosts + b.hosts - shared_hosts) AS similarity
    FROM neighbours AS n JOIN totals AS a ON a.apex = n.apex JOIN totals AS b ON b.apex = n.other)
SELECT apex,
       (row_number() OVER (PARTITION BY apex ORDER BY similarity DESC, shared_hosts DESC, other))::INT AS position,
       other AS related_apex, shared_hosts, similarity
FROM scored QUALIFY position <= 5"""

INFRASTRUCTURE_CLUSTERS = f"{_WITH_LINKS}, {CONNECTED_COMPONENTS}"

PIVOT_EXPANSION_HOPS = f"""{_WITH_LINKS},
reached (apex, hops, nearest_seed) USING KEY (apex) AS (
    SELECT apex, 0, apex FROM domains WHERE is_seed
    UNION ALL
    SELECT n.other, min(hops) + 1, min(nearest_seed)
    FROM reached AS frontier JOIN neighbours AS n ON n.apex = frontier.apex
    WHERE n.other NOT IN (SELECT apex FROM recurring.reached)
    GROUP BY n.other)
SELECT * FROM reached"""

_PROPAGATION_STEPS = ",".join(f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT apex, is_seed, coalesce(0.15 * is_seed::INT + 0.85 * avg(host_score), is_seed::INT) AS score
    FROM domains LEFT JOIN links USING (apex)
    LEFT JOIN (SELECT host, avg(score) AS host_score FROM links JOIN scores_{step} USING (apex) GROUP BY host)
    USING (host)
    GROUP BY apex, is_seed)""" for step in range(10))

ABUSE_RISK_PROPAGATION = f"""{_WITH_LINKS},
scores_0 AS (SELECT apex, is_seed::DOUBLE AS score FROM domains), {_PROPAGATION_STEPS}
SELECT * FROM scores_10"""

CNAME_CHAIN_TARGETS = f"""
WITH RECURSIVE pointers AS (
    SELECT data_date, {clean("response_name")} AS alias_name, min({clean("cname_name")}) AS target
    FROM dns_measurements WHERE response_type = 'CNAME' AND alias_name <> '' AND {clean("cname_name")} <> ''
    GROUP BY ALL),
walks AS (
    SELECT *, [alias_name] AS visited FROM pointers
    UNION ALL
    SELECT walks.data_date, walks.alias_name, pointers.target, visited || [walks.target]
    FROM walks JOIN pointers ON pointers.data_date = walks.data_date AND pointers.alias_name = walks.target
    WHERE NOT list_contains(visited, walks.target)),
ends AS (
    SELECT *, list_contains(visited, target) AS loops FROM walks
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY data_date, alias_name))
SELECT data_date, alias_name, CASE WHEN NOT loops THEN target END AS final_target,
       CASE WHEN NOT loops THEN len(visited)::INT END AS hops, loops
FROM ends"""
