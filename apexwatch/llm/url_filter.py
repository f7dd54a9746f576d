"""URL filtering with allow and block rules, falling back to link-based host reputation for unmatched URLs.

Trust propagates along links from allowlisted hosts (Gyöngyi et al., "Combating web spam with TrustRank",
2004). Distrust propagates along reversed links from blocklisted hosts, because a site controls its outbound links
but not its inbound links (Krishnan and Raj, "Web spam detection with Anti-Trust Rank", 2006).
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.operators.joins import HotKeys, lookup_join
from apexwatch.scratch import materialize, release

RULE_SCHEMA = "verdict STRING, host STRING, path STRING"

DAMPING = 0.85
TOLERANCE = 1e-4
BLOCK_MARGIN = 0.25

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Captures the host of an outbound link, skipping links marked nofollow, ugc or sponsored.
_LINKED_HOST = (
    r"""(?i)<a(?=\s)(?![^<>]*\srel\s*=\s*["']?[\w ]*\b(?:nofollow|ugc|sponsored)\b)"""
    r"""[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    margin: float = BLOCK_MARGIN,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict`` and host scores for each page (``page_id``, ``url``, ``html``).

    A rule (``RULE_SCHEMA``) matches by path prefix on its host and all subdomains. The longest matching rule
    applies, with ties resolved to ``block``. A host's ``trust`` and ``distrust`` are seeded with the fractions of
    its pages that rules allow and block. Linked hosts' root URLs are included, so a seed need not have been
    crawled. A page with no matching rule is blocked if its host's distrust exceeds its trust by at least ``margin``.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed.
    Null or empty HTML has no links, and long HTML is scanned in full. The output has one row per input row, even
    for null or duplicate ids, and is empty for empty input. Other columns are ignored.
    """
    outlinks = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST)))
    parsed = materialize(
        pages.select(
            "page_id",
            _ascii_lower(_url_part(1)).alias("host"),
            _url_part(2).alias("path"),
            outlinks.alias("linked"),
        )
    )
    links = parsed.select("host", F.explode("linked").alias("target")).withColumn(
        "target", _ascii_lower(F.col("target"))
    )
    crawled_urls = parsed.selectExpr("page_id", "host", "path", "true AS crawled")
    root_urls = links.selectExpr(
        "target AS host", "'/' AS path", "false AS crawled"
    ).distinct()
    rule_verdicts = materialize(
        _apply_rules(
            crawled_urls.unionByName(root_urls, allowMissingColumns=True), rules
        )
    )
    seeds = (
        rule_verdicts.filter("host != ''")
        .groupBy("host")
        .agg(
            F.expr("avg(int(verdict <=> 'allow')) AS trust"),
            F.expr("avg(int(verdict <=> 'block')) AS distrust"),
        )
    )
    scores = propagate_trust(links.filter("host != ''"), seeds, damping, tolerance)
    fallback_verdict = F.when(
        F.col("distrust") - F.col("trust") >= margin, "block"
    ).otherwise("allow")
    return (
        lookup_join(rule_verdicts.filter("crawled"), scores, ["host"], "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("verdict", F.coalesce("verdict", fallback_verdict))
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each host reachable from the seeds over ``links`` (``host``, ``target``).

    Both are personalised PageRank scores on the scale of the seeds, so an isolated host keeps its seed values
    regardless of graph size. Links are deduplicated and self-loops are dropped. Iteration stops once the remaining
    steps could add at most ``tolerance`` to each of total trust and total distrust. Every score is therefore
    within ``tolerance`` of its exact value, regardless of the number of seeds.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the walk ends only with a damping below 1 and a positive tolerance"
        )
    edges_expr = "stack(2, 'trust', host, target, 'distrust', target, host) AS (kind, host, target)"
    edges = materialize(
        links.filter("host != target")
        .select("host", "target")
        .distinct()
        .selectExpr(edges_expr)
    )
    node_keys = ["kind", "host"]
    hot_keys = HotKeys(edges, node_keys)
    aggs = [F.sum(name).alias(name) for name in ("score", "moving", "degree")]

    seed_scores = seeds.selectExpr(
        "host",
        "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (kind, score)",
    )
    initial = seed_scores.filter("score > 0").selectExpr(
        *node_keys, "score", "score AS moving", "0L AS degree"
    )
    state = materialize(
        initial.union(edges.selectExpr(*node_keys, "0D", "0D", "1L"))
        .groupBy(*node_keys)
        .agg(*aggs)
    )
    # Upper bound on the score that a unit of residual mass can still add: damping + damping ** 2 + ...
    residual_factor = damping / (1 - damping)
    while True:
        frontier = state.filter("moving > 0 AND degree > 0")
        if all(
            residual_factor * mass <= tolerance
            for _, mass in frontier.groupBy("kind").sum("moving").collect()
        ):
            break
        contributions = frontier.select(
            *node_keys, (damping * F.col("moving") / F.col("degree")).alias("share")
        )
        updates = hot_keys.join(edges, contributions).selectExpr(
            "kind", "target", "share", "share", "0L"
        )
        base_state = state.withColumn("moving", F.lit(0.0))
        previous_state = state
        state = materialize(base_state.union(updates).groupBy(*node_keys).agg(*aggs))
        release(previous_state)
    score_aggs = [
        F.expr(f"sum(if(kind = '{kind}', score, 0)) AS {kind}")
        for kind in ("trust", "distrust")
    ]
    return materialize(state.filter("score > 0").groupBy("host").agg(*score_aggs))


def _url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and its ``verdict``. Rules are joined to distinct hosts on suffix to scale to large rule lists."""
    rules = materialize(
        rules.filter("host != '' AND verdict IN ('allow', 'block')")
        .select(
            _ascii_lower(F.col("host")).alias("suffix"),
            F.expr("coalesce(path, '') AS prefix"),
            "verdict",
        )
        .withColumn("rule", F.concat("suffix", "prefix"))
    )
    max_labels = rules.agg(F.expr("max(size(split(suffix, '[.]')))")).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    host_suffixes = (
        urls.select("host").distinct().withColumn("suffix", F.explode(suffixes))
    )
    host_rules = materialize(
        lookup_join(host_suffixes, rules, ["suffix"])
        .groupBy("host")
        .agg(
            F.expr(
                "collect_set(struct(length(rule) AS length, verdict, rule, prefix)) AS rules"
            )
        )
    )
    return (
        lookup_join(urls, host_rules, ["host"], "left")
        .withColumn(
            "best",
            F.expr("array_max(filter(rules, rule -> startswith(path, rule.prefix)))"),
        )
        .select(*urls.columns, "best.rule", "best.verdict")
    )
