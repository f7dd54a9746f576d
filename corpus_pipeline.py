"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage processes texts without truncation, preserves extra columns regardless of name,
and returns empty output for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apexwatch.llm import decontamination, jaccard_join, mixing, quality, secret_scan
from apexwatch.llm.queries import SITE_COLUMNS, SOURCE_WEIGHTS
from apexwatch.llm.tables import read_table
from apexwatch.scratch import materialize_result, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts, and documents more likely to be low quality than high quality. Ties are kept.

    Null sources and languages form their own sites. Rows with the same id, including null, are filtered as a group.
    """
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model, *SITE_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per exact or near-duplicate cluster. Rows with no words or no id are all kept."""
    return jaccard_join.deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, treating rows with the same id as a group. Keep null and empty texts."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for those rows. Other rows pass through unchanged."""
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    redacted_df = secret_scan.calibrate_scanner(docs).redact(nested_df)
    n_chars = F.when(F.expr("text <=> row.text"), F.col("row.n_chars")).otherwise(
        F.length("text")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, numbering the copies in ``epoch``.

    The null source is also weighted. Texts with no words are dropped, and rows with the same id are sampled together.
    """
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).take(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    A stage's intermediate tables and materialized input are released as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
