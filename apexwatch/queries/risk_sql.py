"""DuckDB SQL equivalents of the ``risk`` queries that can be expressed in SQL."""

from apexwatch.queries.certificates_sql import CT_OBSERVATIONS
from apexwatch.queries.corpus_sql import ENRICH_DOMAINS
from apexwatch.queries.feeds_sql import edit_distance, joined, with_name_features
from apexwatch.queries.lookups_sql import RANKING_DAILY_INGEST
from apexwatch.queries.snapshots_sql import CURRENT_CORPUS

MATCH_BRANDS = f"""
WITH compared AS (
    SELECT tld, fqdn, brand, term,
           CASE WHEN label = term THEN 1 WHEN contains(label, term) THEN 2
                WHEN length(term) < 6 OR abs(length(label) - length(term)) > 1 THEN NULL
                WHEN {edit_distance("label", "term")} = 1 THEN 3 END AS kind
    FROM ({CURRENT_CORPUS}) JOIN (SELECT DISTINCT brand, lower(term) AS term FROM brand_terms) AS terms ON term <> ''
    WHERE NOT EXISTS (FROM brand_terms AS owned WHERE owned.brand = terms.brand AND lower(official_apex) = lower(fqdn)))
SELECT tld, fqdn, brand, ['exact', 'contains', 'typo'][min(kind)] AS match_kind, first(term ORDER BY kind, term) AS term
FROM compared WHERE kind IS NOT NULL GROUP BY ALL"""

SCORE_DOMAINS = f"""
WITH tested AS (
    SELECT tld, fqdn, unnest([
        {{signal: 'brand', weight: 40, category: 'impersonation', fired: matches IS NOT NULL}},
        {{signal: 'lure', weight: 25, category: 'phishing',
          fired: regexp_matches(label, 'login|secure|verify|account')}},
        {{signal: 'new', weight: 15, category: 'age', fired: is_new}},
        {{signal: 'digits', weight: 10, category: 'structure', fired: digit_count >= 3}},
        {{signal: 'hyphens', weight: 10, category: 'structure', fired: hyphen_count >= 2}}], recursive := true)
    FROM ({with_name_features(f"SELECT tld, fqdn, is_new FROM ({CURRENT_CORPUS})")})
    LEFT JOIN (SELECT tld, fqdn, count(*) AS matches FROM ({MATCH_BRANDS}) GROUP BY ALL) USING (tld, fqdn))
SELECT tld, fqdn, {joined("signal", "fired")} AS signals, {joined("category", "fired")} AS categories,
       coalesce(sum(weight) FILTER (fired), 0)::DOUBLE AS risk_score,
       CASE WHEN risk_score = 0 THEN 'clean' WHEN risk_score < 30 THEN 'low'
            WHEN risk_score < 60 THEN 'medium' ELSE 'high' END AS risk_band
FROM tested GROUP BY tld, fqdn"""

RISK_RULE_BACKTEST = f"""
WITH labelled AS (
    SELECT string_split(signals, ',') AS signals,
           ['low', 'medium', 'high'][:coalesce(list_position(['low', 'medium', 'high'], risk_band), 0)] AS bands,
           (SELECT min(verdict) FROM domain_verdicts AS v
            WHERE lower(v.fqdn) = lower(scored.fqdn) AND verdict IN ('abusive', 'benign')) AS label
    FROM ({SCORE_DOMAINS}) AS scored),
tests AS (
    SELECT 'signal' AS kind, unnest(['brand', 'lure', 'new', 'digits', 'hyphens']) AS name
    UNION ALL SELECT 'band', unnest(['low', 'medium', 'high'])),
outcomes AS (SELECT *, list_contains(signals || bands, name) AS hit FROM tests LEFT JOIN labelled ON true)
SELECT kind, name, count(*) FILTER (hit) AS flagged, count(*) FILTER (hit AND label = 'abusive') AS true_positives,
       count(*) FILTER (hit AND label = 'benign') AS false_positives,
       count(*) FILTER (NOT hit AND label = 'abusive') AS missed,
       true_positives / nullif(count(label) FILTER (hit), 0) AS "precision",
       true_positives / nullif(count(*) FILTER (label = 'abusive'), 0) AS recall
FROM outcomes GROUP BY kind, name"""

CASE_FILE_EXPORT = f"""
SELECT tld, fqdn, risk_score, risk_band, coalesce(matched, '') AS brands, a_records, nameservers, mx_records,
       coalesce(certified, 0) AS ct_names, ct_first_seen
FROM ({SCORE_DOMAINS}) JOIN ({ENRICH_DOMAINS}) USING (tld, fqdn)
LEFT JOIN (SELECT tld, fqdn, {joined("brand")} AS matched FROM ({MATCH_BRANDS}) GROUP BY ALL) USING (tld, fqdn)
LEFT JOIN (SELECT apex, count(DISTINCT fqdn) AS certified, min(observed_date) AS ct_first_seen
           FROM ({CT_OBSERVATIONS}) GROUP BY apex) ON apex = lower(fqdn)
WHERE risk_band IN ('medium', 'high')"""

SIMILAR_NAME_PAIRS = f"""
WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS size
    FROM (SELECT DISTINCT label, unnest([substr(label, i, 3) FOR i IN range(1, length(label) - 1)]) AS gram
          FROM ({CURRENT_CORPUS})))
SELECT a.label AS label_a, b.label AS label_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams AS a JOIN grams AS b ON a.gram = b.gram AND a.label < b.label
GROUP BY a.label, b.label, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""


def _bigrams_sql(labels_table: str) -> str:
    return f"""
SELECT label, unnest([substr(symbols, i, 2) FOR i IN range(1, length(symbols))]) AS pair
FROM (SELECT label, '^' || regexp_replace(label, '[^a-z0-9-]', '?', 'g') || '^' AS symbols
      FROM {labels_table} WHERE label <> '')"""


GENERATED_NAME_SCORE = f"""
WITH popular AS (SELECT DISTINCT lower(split_part(apex, '.', 1)) AS label FROM ({RANKING_DAILY_INGEST})),
listed AS (SELECT DISTINCT label FROM ({CURRENT_CORPUS})),
trained AS ({_bigrams_sql("popular")})
SELECT label, avg(-log2((coalesce(of_pair, 0) + 1) / (coalesce(of_symbol, 0) + 39))) AS surprise,
       label IN (FROM popular) AS in_training
FROM ({_bigrams_sql("listed")})
LEFT JOIN (SELECT pair, count(*) AS of_pair FROM trained GROUP BY ALL) USING (pair)
LEFT JOIN (SELECT pair[1] AS symbol, count(*) AS of_symbol FROM trained GROUP BY ALL) ON symbol = pair[1]
GROUP BY label"""
