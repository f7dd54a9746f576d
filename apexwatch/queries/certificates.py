"""Batch queries over Certificate Transparency (CT) logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apexwatch.operators import certificates, documents, leaves, sharing_graph
from apexwatch.queries.feeds import REPORT_DAY, Feeds, flatten_arrays


def ct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one observation per DNS name in each distinct log entry."""
    return Feeds(spark, data_dir).observations.drop("observed_at")


def ct_leaf_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the DNS names from each distinct raw log leaf (certificate or precertificate).

    A leaf that has no names or is ``malformed`` still produces a row, so it is not mistaken for a gap in its log.
    """
    return leaves.explode_leaf_names(Feeds(spark, data_dir).table("ct_leaves"))


def ct_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact certificate metrics per domain and day.

    Many new names under one domain in a day suggest that it hosts phishing pages.
    """
    return certificates.exact_rollup(Feeds(spark, data_dir).observations)


def ct_apex_trends(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Merge stored daily partial aggregates into month-to-date certificate metrics per domain as of ``day``.

    Distinct counts are approximate, so any date range can be queried without rescanning the observations.
    """
    feeds = Feeds(spark, data_dir)
    partials_df = feeds.platform.lake.ct_rollup.partials.replace(
        certificates.rollup_states(feeds.observations)
    )
    return certificates.apex_trends(partials_df, day.replace(day=1), day)


def ct_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the log index ranges that polling missed and that need to be backfilled."""
    return certificates.find_index_gaps(Feeds(spark, data_dir).table("ct_certificates"))


def certificate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains by shared certificates, which suggest common ownership."""
    return sharing_graph.find_certificate_clusters(
        Feeds(spark, data_dir).certified_names
    )


def ct_aggregates_publish(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Publish the corpus with per-domain certificate aggregates and return the documents that have them."""
    feeds = Feeds(spark, data_dir, day)
    aggregates = feeds.certified
    corpus = feeds.platform.lake.corpus.publish(
        documents.update_documents(feeds.corpus, aggregates)
    )
    return flatten_arrays(
        corpus.filter("ct_first_seen IS NOT NULL"),
        "tld",
        "fqdn",
        *aggregates.drop("apex").columns
    )


def ct_archive_and_scan(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Store all observations, archive those before ``day``, and return counts per day, log and storage tier."""
    feeds = Feeds(spark, data_dir)
    certificate_store = feeds.platform.lake.certificates
    certificate_store.store(feeds.observations)
    certificate_store.archive_before(day)
    return (
        certificate_store.read()
        .groupBy("observed_date", "ct_log_source", "tier")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("count(DISTINCT fqdn) AS names"),
            F.expr("count(DISTINCT apex) AS apexes"),
        )
    )
