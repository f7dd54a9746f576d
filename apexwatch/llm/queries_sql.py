"""Brute-force DuckDB reference SQL for the corpus queries, limited to columns that need no model or hash."""

# Computes connected components. Must follow a links(a, b) CTE that contains each edge in both directions.
_COMPONENTS_CTE = """
reached(a, b) AS (
    SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
),
components AS (SELECT a AS id, min(b) AS least_id FROM reached GROUP BY a)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place : place + 4], ' ') FOR place IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b FROM sized one JOIN sized other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(least_id, doc_id) AS component_id
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) LEFT JOIN components ON id = doc_id
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b FROM usable one JOIN usable other ON one.vec_id != other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.95
),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, coalesce(least_id, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER copies, page_id) END AS refers_to
    FROM payloads WINDOW copies AS (PARTITION BY payload_digest)
)
SELECT *, if(refers_to IS NULL, 'response', 'revisit') AS record_type FROM resolved
"""

SOURCE_TARGETS = r"""
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sizes GROUP BY source
),
shares(turn, per_weight) AS (
    SELECT 0, sum(source_size) / sum(weight) FROM sources
    UNION ALL
    SELECT turn + 1, sum(source_size - if(is_full, 3 * source_size, 0)) / sum(weight) FILTER (NOT is_full)
    FROM (SELECT *, weight * per_weight > 3 * source_size AS is_full FROM shares, sources)
    GROUP BY turn HAVING turn < count(*)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM shares)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

URL_VERDICTS = """
WITH rules(verdict, suffix, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
)
SELECT page_id, host, path, suffix || prefix AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

SECRET_COUNTS = r"""
WITH matches AS (
    SELECT doc_id,
        regexp_extract_all(
            text, '(?i:password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 1
        ) AS assigned,
        regexp_extract_all(text, 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(text, '[0-9a-f]+') AS hex_runs
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
SELECT doc_id,
    len([found FOR found IN assigned IF length(found) >= 8]) AS n_assign,
    len([found FOR found IN access_keys IF length(found) >= 16]) AS n_access,
    len([found FOR found IN hex_runs IF length(found) >= 32]) AS n_hex
FROM matches
"""
