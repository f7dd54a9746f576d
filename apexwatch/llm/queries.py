"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apexwatch.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    mixing,
    quality,
    secret_scan,
    toxicity,
    url_filter,
    warc,
)
from apexwatch.llm.tables import read_table
from apexwatch.scratch import new_scratch_path

# Documents have no URL, so use the source as the host and the language as the path.
SITE_COLUMNS = ("source", "lang")

TOXICITY_THRESHOLD = 0.7

SOURCE_WEIGHTS = (5, 2, 1)

ARCHIVED_AT = datetime(2026, 5, 29, tzinfo=UTC)

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality, from its text and its site's prior."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model, *SITE_COLUMNS)


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each page's record metadata."""
    path = new_scratch_path(spark, "warc")
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages")), path, ARCHIVED_AT
    )
    records = warc.resolve_revisits(warc.read_archives(spark, path, payloads=False))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "record_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return (
        mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))
        .report()
        .drop("budget")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's position in the link graph."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and cluster for each embedding."""
    return embedding_dedup.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their word shingles."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different parameters."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated_documents(docs, benchmark)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and a digest of the spans matched by known patterns."""
    docs = read_table(spark, data_dir, "documents")
    scanned_docs = docs.select(
        "doc_id", secret_scan.calibrate_scanner(docs).spans("text").alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_docs.select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic pages and pages weakly labelled by their markup."""
    pages = read_table(spark, data_dir, "pages")
    training_pages = html_extraction.create_synthetic_pages(spark).union(
        html_extraction.sample_weakly_labelled_pages(pages)
    )
    text = html_extraction.extract_main_text(
        html_extraction.train_extractor(training_pages), "html"
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the documents are ``held_out`` from training for evaluation.

    Negative (non-toxic) labels are used only to estimate the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .filter("toxic IN (0, 1)")
    )
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.train_toxicity(
        docs.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    scored_docs = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
