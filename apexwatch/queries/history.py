"""Normalization, storage, retention and data quality queries for bulk DNS measurements."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apexwatch.operators import profiles, publications, records, timelines
from apexwatch.operators.common import filter_snapshot
from apexwatch.queries.feeds import REPORT_DAY, Feeds, flatten_arrays


def registered_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct queried name with its registered domain.

    The registered domain is the grouping key throughout, since it is the unit of ownership.
    """
    feeds = Feeds(spark, data_dir)
    return records.get_queried_names(feeds.table("dns_measurements"), feeds.suffixes)


def normalize_dns_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all valid measurements to the history record schema.

    The feed has one value column per record type, but downstream steps expect a single response column.
    """
    return Feeds(spark, data_dir).records()


def apex_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's addresses, nameservers, mail hosts and DNSSEC status per day and basis.

    These profiles are used to enrich the domain documents.
    """
    return flatten_arrays(
        profiles.build_daily_profiles(
            Feeds(spark, data_dir).records(profiles.PROFILE_TYPES)
        )
    )


def dns_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all landed feed files and reconcile raw, loaded and dropped row counts per source and day.

    A spike in dropped rows is the first sign that a publisher changed its format.
    """
    feeds = Feeds(spark, data_dir)
    landing = feeds.landed("dns_measurements").landing
    return records.audit_load(
        landing.read_measurements(landing.dns.publications()), feeds.suffixes
    )


def _count_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return publications.count_publications(
        feeds.table("dns_measurements"), feeds.table("apex_list_lines")
    )


def latest_partition_asof(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 5, 18),
    last: date = date(2026, 5, 31),
) -> DataFrame:
    """Return each source's latest partition as of each run date in a backfill.

    Sources skip days, so a run uses the latest file in the seven-day window ending on its run date.
    """
    return publications.get_latest_publications_as_of(
        _count_publications(spark, data_dir), first, last
    )


def feed_coverage(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """List the DNS sources and country lists that have data, and whether each is loadable as of ``day``."""
    return publications.summarize_coverage(_count_publications(spark, data_dir), day)


def feed_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily partitions whose row count is far below or above the source's baseline."""
    return publications.check_volumes(_count_publications(spark, data_dir))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history records per day and basis."""
    return records.count_rows(
        Feeds(spark, data_dir).records(), ["observed_date", "basis"]
    )


def dns_day_rollup(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Deduplicate one day's records across both bases, ready to upsert into the latest-state table."""
    daily_df = filter_snapshot(Feeds(spark, data_dir).records(), observed_date=day)
    return records.latest_state(records.to_latest_state_rows(daily_df, single_day=True))


def dns_current_upsert(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Upsert three out-of-order batches and return the latest-state table.

    The batches are the four days before ``day``, then ``day`` onwards, then all older days.
    The latest observation of each record is kept, so a late backfill cannot overwrite newer state.
    """
    feeds = Feeds(spark, data_dir)
    state_table = feeds.platform.lake.dns_current
    records_df = feeds.records()
    observed_date = F.col("observed_date")
    cutoff = day - timedelta(4)
    for predicate in (
        (observed_date >= cutoff) & (observed_date < day),
        observed_date >= day,
        observed_date < cutoff,
    ):
        state_table.add(records.to_latest_state_rows(records_df.filter(predicate)))
    return state_table.read()


def retain_history(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    retention_days: int = records.RETENTION_DAYS,
) -> DataFrame:
    """Backfill the full history and apply the retention policy as of ``day``.

    Return the remaining row counts and expiry dates per day, basis and source.
    """
    feeds = Feeds(spark, data_dir)
    history = feeds.platform.lake.history
    history.backfill(feeds.records())
    history.expire(day, retention_days)
    counts_df = records.count_rows(
        history.by_apex.read(), ["observed_date", "basis", "source"]
    )
    return counts_df.withColumn(
        "expires_on", F.date_add("observed_date", retention_days)
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four sanity-check metrics for each zone's load."""
    return records.summarize_zone_loads(Feeds(spark, data_dir).records())


def ttl_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate TTL quantiles per source and record type, as a baseline for detecting short-lived records."""
    return records.compute_ttl_quantiles(Feeds(spark, data_dir).records())


def dns_history_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous date ranges in which each domain had each record.

    A day with no measurements for the domain does not count as a gap.
    """
    return timelines.build_record_timeline(Feeds(spark, data_dir).records())


def infrastructure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a domain changed its addresses, nameservers or mail hosts.

    A move to entirely new hosts often indicates a sale, a hijack or the start of a campaign.
    """
    return flatten_arrays(
        timelines.detect_infrastructure_changes(
            Feeds(spark, data_dir).records(records.LINK_TYPES)
        )
    )
