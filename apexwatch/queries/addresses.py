"""IP address space queries: registry blocks and the domains hosted in them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apexwatch.functions.addresses import ip4_to_number
from apexwatch.operators import hosting, registries
from apexwatch.operators.common import evaluate_once
from apexwatch.operators.records import ADDRESS_TYPES
from apexwatch.plans import address_blocks
from apexwatch.queries.feeds import REPORT_DAY, Feeds
from apexwatch.sources import replay


def load_rir_delegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the allocated and assigned IPv4 ranges from all registries' pipe-delimited files."""
    feeds = Feeds(spark, data_dir)
    delegation_feed = feeds.platform.landing.delegations
    replay.land_delegations(feeds.table("registry_lines"), feeds.platform.landing)
    return registries.parse_delegations(
        delegation_feed.read(delegation_feed.publications())
    )


def ranges_to_cidrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delegated range in every file to the minimal set of CIDR blocks that covers it."""
    return registries.ranges_to_cidrs(
        registries.parse_delegations(Feeds(spark, data_dir).delegation_lines)
    )


def registry_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the registry job for each day that has files, oldest first, and return the stored blocks."""
    feeds = Feeds(spark, data_dir)
    platform = feeds.platform
    replay.land_delegations(feeds.table("registry_lines"), platform.landing)
    for day in sorted(
        {partition.day for partition in platform.landing.delegations.publications()}
    ):
        address_blocks.ingest_delegations(platform, day)
    return platform.lake.delegated_blocks.read().drop("netname", "file_date")


def whois_jsonl_ingest(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the WHOIS job on the bzip2 files for all dates, and return the stored blocks."""
    feeds = Feeds(spark, data_dir)
    replay.land_whois(feeds.table("registry_lines"), feeds.platform.landing)
    address_blocks.ingest_whois(feeds.platform, day, catch_up=True)
    return feeds.platform.lake.whois_blocks.read().drop("file_date")


def ip_to_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each IPv4 address from the DNS measurements and PTR sweeps to its most specific registry block.

    Abuse reports should be sent to that block's holder.
    """
    feeds = Feeds(spark, data_dir)
    observed_ips_df = (
        feeds.table("ptr_answers")
        .select("ip")
        .union(feeds.table("dns_measurements").select("ip4_address"))
    )
    addresses_df = evaluate_once(
        observed_ips_df.dropna().distinct(), "ip4", ip4_to_number("ip")
    ).filter("ip4 IS NOT NULL")
    return registries.locate_addresses(
        addresses_df, feeds.delegated_blocks, feeds.whois_blocks
    )


def prefix_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all overlaps between delegated and WHOIS blocks, and flag country mismatches.

    A mismatch suggests leased or hijacked address space.
    """
    feeds = Feeds(spark, data_dir)
    return registries.find_block_overlaps(feeds.delegated_blocks, feeds.whois_blocks)


def address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hosting address with its domains, registry holder and reverse DNS name.

    A PTR record can claim any name, so it counts as forward-confirmed only if the name was seen to resolve
    to the address.
    """
    feeds = Feeds(spark, data_dir)
    records_df = feeds.records(["A"])
    return hosting.describe_addresses(
        records_df, feeds.reverse_dns, feeds.delegated_blocks, feeds.whois_blocks
    )


def prefix_popularity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the weekly rankings of routed prefixes by hosted domain count."""
    feeds = Feeds(spark, data_dir)
    return feeds.platform.lake.prefix_popularity.replace(
        hosting.weekly_prefix_ranking(feeds.records(ADDRESS_TYPES))
    )


def hosting_abuse_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of abusive domains on each routed prefix.

    The lift over the overall abuse rate identifies hosting providers that tolerate abuse.
    """
    feeds = Feeds(spark, data_dir)
    return hosting.abuse_by_prefix(
        feeds.records(ADDRESS_TYPES), feeds.table("domain_verdicts")
    )


def hosting_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosted domains and addresses by country and network, with subtotals and a grand total."""
    return hosting.count_by_network(Feeds(spark, data_dir).records(ADDRESS_TYPES))


def fast_flux_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains that rotate through many short-lived addresses in several networks within a week.

    Botnets use this technique to evade IP-based blocking.
    """
    return hosting.detect_fast_flux(Feeds(spark, data_dir).records(["A"]))
