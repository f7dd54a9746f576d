"""Mix sources to target weights by deterministic sampling on a hash of each document's id.

To upsample a source 2.4 times, every document is emitted twice, and those whose hash is below a threshold are
emitted a third time. A histogram of word counts by hash bucket locates the bucket containing that threshold,
and only that bucket is subdivided. Documents are therefore aggregated and filtered, but never sorted or shuffled.
All budgets use the same hash, which makes a smaller mix a subset of every larger one.

Everything here is a DataFrame expression. Windows run over sources or over one histogram, never over documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apexwatch.llm.frames import null_safe_key
from apexwatch.llm.text import WORD_PATTERN
from apexwatch.operators.joins import lookup_join
from apexwatch.scratch import materialize

BUCKET_BITS = 12
LEVELS = 3


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with the number of copies of each document for one or more budgets. Created by ``plan_mix``."""

    sizes: DataFrame
    thresholds: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target``, ``copies`` and words ``taken`` per document and ``budget``."""
        return lookup_join(self.sizes, self.thresholds, ["key"]).select(
            *("doc_id", "size", "source_size", "target"),
            (F.col("size") * _copy_count()).alias("taken"),
            F.when(F.col("size") > 0, _copy_count()).otherwise(0).alias("copies"),
            *("source", "budget"),
        )

    def take(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Sample ``docs`` for ``budget``, numbering copies from 1 in ``epoch`` (overwritten if it already exists)."""
        keyed_docs = docs.filter(F.col("text").rlike(WORD_PATTERN)).select(
            F.struct("*").alias("row"),
            null_safe_key("source").alias("key"),
            _hash_position(self.seed).alias("position"),
        )
        with_thresholds = lookup_join(
            keyed_docs, self.thresholds.filter(F.col("budget") == budget), ["key"]
        )
        epochs = F.explode(
            F.when(_copy_count() > 0, F.sequence(F.lit(1), _copy_count().cast("int")))
        )
        with_epochs = with_thresholds.select("row", epochs.alias("epoch"))
        return with_epochs.select(
            F.col("row").withField("epoch", F.col("epoch")).alias("row")
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan mixes of ``docs`` (``doc_id``, ``text``, ``source``) using ``weights`` (``source``, ``weight``).

    Each budget is a fraction of the total word count and is allocated by weight. A source is capped at ``max_epochs``
    times its size, with the shortfall redistributed to the others. Each source is within half a document of its target.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null and empty texts
    have size 0 and are never sampled; long texts are not truncated. Rows with duplicate or null ids are all counted
    and sampled together, as are hash collisions. Empty input produces empty output. Other columns are ignored.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = materialize(
        docs.select(
            "doc_id",
            null_safe_key("source").alias("key"),
            word_count.alias("size"),
            _hash_position(seed).alias("position"),
        )
    )
    targets = materialize(_allocate_targets(sizes, weights, budgets, max_epochs))
    boundaries = targets.filter("source_size > 0").selectExpr(
        "key",
        "budget",
        "0L AS boundary",
        "bigint(round(target)) % source_size AS missing",
    )
    for level in reversed(range(LEVELS)):
        boundaries = materialize(
            _refine_boundaries(sizes, boundaries, level * BUCKET_BITS)
        )
    thresholds = targets.join(boundaries, ["key", "budget"], "left").selectExpr(
        *targets.columns,
        "if(key = '', NULL, substr(key, 2)) AS source",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "coalesce(boundary + int(2 * missing > words), 0) AS threshold",
    )
    return MixPlan(sizes, materialize(thresholds), seed)


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(weights))[source_idx % len(weights)])
    )


def _hash_position(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - LEVELS * BUCKET_BITS
    )


def _copy_count() -> Column:
    return F.expr("epochs + int(position < threshold)")


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count per budget by water-filling.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming all earlier ones are capped
    gives a candidate rate (words per unit of weight) for the rest. The actual rate is the maximum of these.
    """
    source_weights = weights.groupBy(null_safe_key("source").alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("most", F.expr(f"if(weight > 0, {max_epochs:d} * source_size, 0)"))
        .withColumn(
            "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
        )
    )
    budget_window = Window.partitionBy("budget")
    running_window = budget_window.orderBy(F.try_divide("most", "weight"), "key")
    capped_words = F.sum("most").over(running_window) - F.col("most")
    remaining_weight = (
        F.sum("weight").over(budget_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    rate = F.try_divide(
        F.col("budget") * F.sum("source_size").over(budget_window) - capped_words,
        remaining_weight,
    )
    target = F.least(
        F.col("most").cast("double"),
        F.col("weight") * F.max("rate").over(budget_window),
    )
    return sources.withColumn("rate", rate).select(
        "key", "budget", "source_size", target.alias("target")
    )


def _refine_boundaries(
    sizes: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Narrow each ``boundary`` bucket to the sub-bucket where the cumulative word count first exceeds ``missing``."""
    bucketed = sizes.filter("size > 0").selectExpr(
        "key",
        "size",
        f"position >> {shift} AS bucket",
        f"position >> {shift + BUCKET_BITS} AS boundary",
    )
    histogram = (
        lookup_join(bucketed, boundaries, ["key", "boundary"])
        .groupBy("key", "budget", "missing", "bucket")
        .agg(F.sum("size").alias("words"))
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    ) - F.col("words")
    return (
        histogram.withColumn("missing", F.col("missing") - preceding_words)
        .filter("missing >= 0 AND missing < words")
        .withColumnRenamed("bucket", "boundary")
    )
