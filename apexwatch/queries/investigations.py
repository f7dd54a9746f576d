"""Lookup queries for investigations. Each query first populates the table it reads from."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apexwatch import investigate
from apexwatch.operators import records
from apexwatch.queries.feeds import REPORT_DAY, Feeds

WATCHED_NAMES = ("www.pagequillo.example",)
WATCHED_BLOCKS = ("10.20.0.10", "10.20.0.0/14", "240.0.1.0/24", "240.0.0.0/4")


def _get_watched_and_reported_names(feeds: Feeds, names: Sequence[str]) -> DataFrame:
    watched_df = feeds.spark.range(1).select(
        F.explode(F.lit(list(names)).cast("array<string>"))
    )
    return feeds.table("domain_verdicts").select("fqdn").union(watched_df)


def domain_latest_records(
    spark: SparkSession, data_dir: str, names: Sequence[str] = WATCHED_NAMES
) -> DataFrame:
    """Return the latest records for the domains of watched and reported names, flagging those still current.

    A record is current if it was seen on its domain's most recent observation date.
    """
    feeds = Feeds(spark, data_dir)
    lake = feeds.platform.lake
    lake.dns_current.add(records.to_latest_state_rows(feeds.records()))
    return investigate.latest_records(
        lake, _get_watched_and_reported_names(feeds, names), feeds.suffixes
    )


def reverse_names_by_block(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    blocks: Sequence[str] = WATCHED_BLOCKS,
) -> DataFrame:
    """Return the PTR names seen for addresses in the given CIDR blocks, from the start of the month to ``day``.

    Neighbouring addresses that share a naming pattern often have the same operator.
    """
    feeds = Feeds(spark, data_dir)
    lake = feeds.platform.lake
    lake.reverse_dns.add(feeds.reverse_dns)
    return investigate.reverse_names(lake, blocks, day.replace(day=1), day)


def domain_certificate_history(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    days: int = 14,
    names: Sequence[str] = WATCHED_NAMES,
) -> DataFrame:
    """Return the certificate names seen under watched and reported domains on each of the last ``days`` days.

    A spike in previously unseen names indicates that a domain has started hosting a campaign.
    """
    feeds = Feeds(spark, data_dir)
    lake = feeds.platform.lake
    lake.certificates.store(feeds.observations)
    requested_names_df = _get_watched_and_reported_names(feeds, names)
    return investigate.certified_names(
        lake, requested_names_df, feeds.suffixes, day - timedelta(days - 1), day
    )
