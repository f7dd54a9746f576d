"""Queries for the domain popularity ranking and the forward and reverse DNS lookups based on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apexwatch.operators import lookups, rankings
from apexwatch.operators.common import filter_snapshot
from apexwatch.plans import own_lookups
from apexwatch.queries.feeds import REPORT_DAY, Feeds, flatten_arrays
from apexwatch.session import run_concurrently
from apexwatch.sources import replay


def ranking_daily_ingest(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Ingest the ranking CSV files for all days and return the stored ranking."""
    platform = Feeds(spark, data_dir).landed("ranking_lines")
    own_lookups.ingest_ranking(platform, day, catch_up=True)
    return platform.lake.ranking.read()


def top_ranked_domains(
    spark: SparkSession, data_dir: str, size: int = rankings.TOP_DOMAINS
) -> DataFrame:
    """Return the top ``size`` domains in the latest ranking.

    These are the targets of the platform's own DNS lookups.
    """
    return rankings.get_top_domains(Feeds(spark, data_dir).ranking, size)


def ranking_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains that entered, left or moved sharply between consecutive rankings.

    A move is sharp if the rank at least halves or doubles. An unknown domain that rises fast may be attracting victims.
    """
    return rankings.find_ranking_movers(Feeds(spark, data_dir).ranking)


def dns_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate forward DNS answers, keeping the latest observation of each per day."""
    return lookups.newest_answers(Feeds(spark, data_dir).answers)


def forward_dns_daily_ingest(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the forward DNS job on a stored ranking and return the stored observations with each target's rank."""
    feeds = Feeds(spark, data_dir)
    platform = feeds.platform
    lake = feeds.platform.lake
    run_concurrently(
        spark,
        lambda: lake.ranking.replace(feeds.ranking),
        lambda: replay.land_answers(feeds.table("resolver_answers"), platform.landing),
    )
    own_lookups.ingest_forward_dns(platform, day)
    df = lake.dns_observations.read().join(
        lake.name_targets.read(), ["fqdn", "observed_date"]
    )
    return flatten_arrays(
        df,
        "fqdn",
        "record_type",
        "value",
        "apex",
        "ttl",
        "observed_at",
        "observed_date",
        "rank",
    )


def rdns_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses from the latest forward lookups as reverse DNS targets."""
    return lookups.address_targets(Feeds(spark, data_dir).answers)


def reverse_dns_daily_ingest(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the reverse DNS job on stored observations and return each target with its stored PTR name, if any."""
    feeds = Feeds(spark, data_dir)
    platform = feeds.platform
    lake = feeds.platform.lake
    run_concurrently(
        spark,
        lambda: lake.dns_observations.add(feeds.answers),
        lambda: replay.land_ptr_answers(feeds.table("ptr_answers"), platform.landing),
    )
    own_lookups.ingest_reverse_dns(platform, day)
    df = lake.address_targets.read().join(
        lake.reverse_dns.read(), ["ip4", "observed_date"], "left"
    )
    return flatten_arrays(
        df,
        "ip",
        "ip4",
        "observed_date",
        "ptr",
        "ptr_apex",
        "asn",
        "country",
        "last_seen",
    )


def bulk_reverse_dns_ingest(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Ingest the address sweeps for all days and return the stored reverse DNS table."""
    platform = Feeds(spark, data_dir).landed("ptr_answers")
    own_lookups.ingest_address_sweep(platform, day, catch_up=True)
    return platform.lake.reverse_dns.read()


def ptr_asof_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each domain's daily IP addresses to their PTR names.

    Later PTR records are excluded, so the result reflects what an investigator could have seen on that day.
    """
    feeds = Feeds(spark, data_dir)
    return lookups.with_reverse_name_as_of(feeds.records(["A"]), feeds.reverse_dns)


def resolver_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top-list feed with the platform's own lookups to assess whether it could replace them."""
    feeds = Feeds(spark, data_dir)
    toplist_df = filter_snapshot(feeds.records(lookups.LOOKUP_TYPES), basis="toplist")
    return lookups.compare_with_feed(feeds.answers, toplist_df)
