"""Queries that read, diff and prune TLD snapshots built from country lists and zone files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apexwatch.operators import documents, snapshots
from apexwatch.operators.profiles import PROFILE_FIELDS
from apexwatch.queries.feeds import REPORT_DAY, Feeds, flatten_arrays


def load_apex_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the domain names in all country lists from gzipped text files."""
    landing = Feeds(spark, data_dir).landed("apex_list_lines").landing
    return documents.parse_listed_names(
        landing.read_list_lines(landing.lists.publications())
    )


def current_corpus(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the documents in each TLD's latest snapshot, across country lists and zone files.

    A domain is new if it was absent from its zone's previous snapshot. Country lists are too incomplete for this check.
    """
    corpus_df = Feeds(spark, data_dir, day).corpus
    return flatten_arrays(
        corpus_df,
        "tld",
        "fqdn",
        "feed",
        "index_date",
        "label",
        *PROFILE_FIELDS,
        "is_new"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domains added and removed between consecutive snapshots of each TLD."""
    return snapshots.diff_snapshots(Feeds(spark, data_dir).snapshots.names())


def returned_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains that dropped out of their TLD and reappeared, flagging changes of nameserver operator.

    An expired domain keeps its backlinks and reputation, which makes it worth buying for abuse.
    """
    return snapshots.find_returned_domains(Feeds(spark, data_dir).snapshots.documents())


def retain_snapshots(
    spark: SparkSession, data_dir: str, keep: int = snapshots.RETAINED_SNAPSHOTS
) -> DataFrame:
    """Publish all snapshots, prune old ones, and return each retained snapshot's document count and recency rank."""
    feeds = Feeds(spark, data_dir)
    corpus = feeds.platform.lake.corpus
    corpus.publish(feeds.snapshots.documents())
    corpus.prune(keep)
    counts_df = (
        corpus.all_snapshots()
        .groupBy("tld", "index_date")
        .agg(F.expr("count(*) AS documents"))
    )
    return counts_df.withColumn(
        "recency",
        F.expr("row_number() OVER (PARTITION BY tld ORDER BY index_date DESC)"),
    )
