"""Queries for zone file records, delegations and the daily corpus build."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apexwatch.operators import zones
from apexwatch.operators.profiles import RECORD_SETS
from apexwatch.plans import corpus_builds
from apexwatch.queries.feeds import REPORT_DAY, Feeds, flatten_arrays


def load_zone_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the complete records of all zone files, quarantine the other lines, and return the records."""
    feeds = Feeds(spark, data_dir)
    lines_df = feeds.table("zone_lines").withColumn("file", F.col("file_id"))
    return corpus_builds.store_zone_records(feeds.platform, lines_df)


def zone_short_form_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse infrastructure records from all zone files, including lines that inherit fields from earlier ones.

    Origins, default TTLs and omitted owners are forward-filled within each file.
    """
    return zones.parse_short_form_records(Feeds(spark, data_dir).table("zone_lines"))


def zone_apex_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's delegation and DNSSEC state per daily zone snapshot."""
    rollup_df = zones.roll_up_by_apex(Feeds(spark, data_dir).zone_records)
    return flatten_arrays(
        rollup_df,
        "tld",
        "snapshot_date",
        "apex",
        *RECORD_SETS,
        "ns_apex",
        "ns_ttl",
        "has_dnssec",
        "record_count"
    )


def zone_corpus_daily_build(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the daily zone job on text files and return the published documents."""
    platform = Feeds(spark, data_dir).landed("zone_lines")
    corpus_builds.build_zone_corpus(platform, day)
    name_columns = ("tld", "fqdn", "label", "collapsed", "label_len", "digit_ratio")
    delegation_columns = (
        "nameservers",
        "ns_apex",
        "a_records",
        "has_dnssec",
        "ns_ttl",
        "record_count",
    )
    return flatten_arrays(
        platform.lake.corpus.current(),
        *name_columns,
        *delegation_columns,
        "is_new",
        "snapshot_date"
    )


def delegation_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains whose nameservers in the zone differ from those measured on the same day.

    A mismatch indicates a stale or hijacked delegation, and either case warrants investigation.
    """
    feeds = Feeds(spark, data_dir)
    return flatten_arrays(
        zones.find_delegation_mismatches(feeds.zone_records, feeds.records(["NS"]))
    )
