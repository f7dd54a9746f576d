"""DuckDB SQL equivalents of the ``lookups`` queries."""

from apexwatch.queries.feeds_sql import clean, ip4, parse_unsigned, utc_day, with_apex
from apexwatch.queries.history_sql import DOMAIN_RECORDS, NORMALIZE_DNS_RECORDS

RANKING_DAILY_INGEST = with_apex(
    f"""
SELECT DISTINCT observed_date, {parse_unsigned("f[1]", 4294967295)} AS rank, f[2] AS domain
FROM (SELECT observed_date, [trim(field, ' ' || chr(9) || chr(13)) FOR field IN string_split(line, ',')] AS f
      FROM ranking_lines)
WHERE len(f) = 2 AND rank > 0 AND domain <> ''""",
    "domain",
)

TOP_RANKED_DOMAINS = f"""
WITH ranking AS ({RANKING_DAILY_INGEST})
SELECT (row_number() OVER (ORDER BY rank, domain))::INT AS position, rank, domain, apex, observed_date
FROM ranking WHERE observed_date = (SELECT max(observed_date) FROM ranking) QUALIFY position <= 10000"""

RANKING_MOVERS = f"""
WITH ranking AS ({RANKING_DAILY_INGEST}),
days AS (
    SELECT observed_date, lag(observed_date) OVER (ORDER BY observed_date) AS previous_date
    FROM (SELECT DISTINCT observed_date FROM ranking) QUALIFY previous_date IS NOT NULL),
compared AS (
    SELECT days.observed_date, lower(ranking.apex) AS apex, previous_date,
           min(rank) FILTER (ranking.observed_date = days.observed_date) AS rank,
           min(rank) FILTER (ranking.observed_date = previous_date) AS previous_rank
    FROM days JOIN ranking ON ranking.observed_date IN (days.observed_date, previous_date)
    WHERE ranking.apex <> '' GROUP BY ALL)
SELECT *, CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
               WHEN 2 * rank <= previous_rank THEN 'rose' WHEN rank >= 2 * previous_rank THEN 'fell' END AS movement
FROM compared WHERE movement IS NOT NULL"""

_ANSWERS = f"""
SELECT * FROM (
    SELECT {clean("fqdn")} AS fqdn, record_type,
           CASE WHEN record_type IN ('MX', 'NS') THEN {clean("value")} ELSE value END AS value,
           {utc_day("observed_at")} AS observed_date, coalesce(ttl, 0) AS ttl, observed_at
    FROM resolver_answers WHERE record_type IN ('A', 'AAAA', 'MX', 'NS', 'TXT'))
WHERE fqdn <> '' AND value <> ''"""

DNS_OBSERVATIONS = f"""
SELECT fqdn, record_type, value, observed_date, apex, ttl, observed_at FROM ({with_apex(_ANSWERS, "fqdn")})
QUALIFY row_number() OVER (PARTITION BY fqdn, record_type, value, observed_date
                           ORDER BY observed_at DESC, ttl DESC) = 1"""

FORWARD_DNS_DAILY_INGEST = f"""
SELECT fqdn, record_type, value, apex, ttl, observed_at, observed_date, rank
FROM ({DNS_OBSERVATIONS})
JOIN (SELECT {clean("domain")} AS fqdn, observed_date, min(rank) AS rank FROM ({TOP_RANKED_DOMAINS}) GROUP BY ALL)
USING (fqdn, observed_date)"""

RDNS_TARGETS = f"""
WITH answers AS ({_ANSWERS})
SELECT DISTINCT value AS ip, {ip4("value")} AS ip4, observed_date FROM answers
WHERE record_type = 'A' AND ip4 IS NOT NULL AND observed_date = (SELECT max(observed_date) FROM answers)"""

_PTR_HITS = f"""
SELECT * FROM (
    SELECT {ip4("ip")} AS ip4, {utc_day("observed_at")} AS observed_date, {clean("ptr")} AS ptr,
           coalesce(asn, 0) AS asn, coalesce(country, '') AS country, observed_at AS last_seen
    FROM ptr_answers)
WHERE ip4 IS NOT NULL AND ptr <> ''"""

BULK_REVERSE_DNS_INGEST = f"""
SELECT ip4, observed_date, ptr, ptr_apex, asn, country, last_seen FROM ({with_apex(_PTR_HITS, "ptr", "ptr_apex")})
QUALIFY row_number() OVER (PARTITION BY ip4, observed_date
                           ORDER BY last_seen DESC, ptr DESC, asn DESC, country DESC) = 1"""

REVERSE_DNS_DAILY_INGEST = f"""
SELECT * FROM ({RDNS_TARGETS}) LEFT JOIN ({BULK_REVERSE_DNS_INGEST}) USING (ip4, observed_date)"""

PTR_ASOF_RECORDS = f"""
SELECT apex, ip, uses.observed_date, ptr, ptr_apex, known.observed_date AS ptr_date,
       (uses.observed_date - known.observed_date)::INT AS age_days
FROM (SELECT DISTINCT apex, response AS ip, coalesce({ip4("response")}, -1) AS ip4, observed_date
      FROM ({DOMAIN_RECORDS}) WHERE query_type = 'A') AS uses
ASOF LEFT JOIN ({BULK_REVERSE_DNS_INGEST}) AS known
ON uses.ip4 = known.ip4 AND uses.observed_date >= known.observed_date"""

RESOLVER_FEED_AGREEMENT = f"""
WITH own AS (
    SELECT fqdn, record_type, observed_date, list_sort(list(DISTINCT value)) AS ours FROM ({_ANSWERS}) GROUP BY ALL),
feed AS (
    SELECT lower(query_name) AS fqdn, query_type AS record_type, observed_date,
           list_sort(list(DISTINCT CASE WHEN query_type IN ('NS', 'MX') THEN lower(response) ELSE response END))
               AS theirs
    FROM ({NORMALIZE_DNS_RECORDS}) WHERE basis = 'toplist' GROUP BY ALL)
SELECT observed_date, record_type, count(*) AS own_names,
       count(*) FILTER (theirs IS NULL) AS not_in_feed,
       count(*) FILTER (ours = theirs) AS same_answers,
       count(*) FILTER (ours <> theirs AND list_has_any(ours, theirs)) AS overlapping,
       count(*) FILTER (NOT list_has_any(ours, theirs)) AS disjoint
FROM own LEFT JOIN feed USING (fqdn, record_type, observed_date) GROUP BY ALL"""
