"""Queries that detect DNS misconfigurations and security exposures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apexwatch.operators import exposure, zones
from apexwatch.operators.common import filter_snapshot, union_all
from apexwatch.operators.publications import LOOKBACK_DAYS, window_start
from apexwatch.operators.snapshots import SnapshotFeeds
from apexwatch.queries.feeds import REPORT_DAY, Feeds
from apexwatch.scratch import materialize

ZONE_TABLES = ("zone_lines", "provider_zone_lines")


def dangling_dependencies(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find NS, MX and CNAME records whose target's apex domain is missing from its zone.

    All zone files are read, including short-form lines, since a missed line would look like an expired domain. A
    dependency is ``claimable`` only if it is still in use and its target domain has not resolved in the last week.
    """
    feeds = Feeds(spark, data_dir, day)
    lines = materialize(
        union_all(
            [zones.expand_short_form_lines(feeds.table(name)) for name in ZONE_TABLES]
        )
    )
    names = SnapshotFeeds(
        feeds.table("apex_list_lines"), lines, feeds.suffixes
    ).current_names(day)
    recent_answers = feeds.answers.filter(
        F.col("observed_date") >= window_start(day, LOOKBACK_DAYS)
    )
    zone_names = materialize(filter_snapshot(names, feed="zone"))
    records = feeds.records(exposure.DEPENDENCY_TYPES)
    return exposure.find_dangling_dependencies(
        records, zone_names, recent_answers, feeds.suffixes
    )


def mail_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each domain's SPF policy and flag domains that are vulnerable to email spoofing."""
    feeds = Feeds(spark, data_dir)
    return exposure.mail_policies(feeds.records(), feeds.table("dns_measurements"))


def dnssec_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains that have had a DS record without a DNSKEY record, or vice versa."""
    return exposure.find_broken_dnssec(Feeds(spark, data_dir).records())
