"""Certificate and zone streaming queries. Each replays its feed in batches, restarting the stream for every batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apexwatch.environment import Platform
from apexwatch.operators import certificates, zone_events
from apexwatch.queries.feeds import Feeds
from apexwatch.sources import replay
from apexwatch.storage.lake import DataLake
from apexwatch.streaming import certificate_stream, early_certificates, zone_stream
from apexwatch.streaming.batches import BatchConsumer

DELIVERIES = 2
MIN_BURST_DOMAINS = 3


def _deliver_certificates(
    platform: Platform, entries: DataFrame, *followers: BatchConsumer
) -> StreamingQuery:
    replay.land_certificates(entries, platform.landing)
    return certificate_stream.start(platform, followers)


def _deliver_messages(
    platform: Platform, messages: DataFrame, *followers: BatchConsumer
) -> StreamingQuery:
    replay.land_zone_messages(messages, platform.landing)
    return zone_stream.start(platform, followers)


def _stream_certificates(
    feeds: Feeds, *followers: BatchConsumer, deliveries: int = DELIVERIES
) -> DataLake:
    for entries in replay.split_certificate_batches(
        feeds.table("ct_certificates"), deliveries
    ):
        _deliver_certificates(feeds.platform, entries, *followers).awaitTermination()
    return feeds.platform.lake


def _stream_zone_events(feeds: Feeds, *followers: BatchConsumer) -> DataLake:
    for messages in replay.split_message_batches(
        feeds.table("zone_events"), DELIVERIES
    ):
        _deliver_messages(feeds.platform, messages, *followers).awaitTermination()
    return feeds.platform.lake


def ct_log_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations ingested by the certificate stream."""
    lake = _stream_certificates(
        Feeds(spark, data_dir), certificate_stream.update_rollup
    )
    return lake.certificates.read().drop("observed_at", "tier")


def ct_leaf_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw CT log leaves and count the ingested entries, observations and quarantined leaves per log.

    A rising share of malformed leaves means that a log or its poller is broken.
    """
    feeds = Feeds(spark, data_dir)
    platform = feeds.platform
    lake = feeds.platform.lake
    for batch_df in replay.split_certificate_batches(
        feeds.table("ct_leaves"), DELIVERIES
    ):
        replay.land_leaves(batch_df, platform.landing)
        certificate_stream.start(
            platform, followers=[], raw_leaves=True
        ).awaitTermination()
    ingested_df = lake.certificates.read().selectExpr(
        *certificates.ENTRY_KEY, "true AS stored"
    )
    quarantined_df = (
        lake.rejects["leaves"].read().selectExpr("source", "position", "false")
    )
    return (
        ingested_df.union(quarantined_df)
        .groupBy("ct_log_source")
        .agg(
            F.expr("count(DISTINCT if(stored, cert_index, NULL)) AS entries"),
            F.expr("count_if(stored) AS observations"),
            F.expr("count(DISTINCT if(stored, NULL, cert_index)) AS malformed"),
        )
    )


def ct_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily per-domain aggregates maintained by the certificate stream."""
    lake = _stream_certificates(
        Feeds(spark, data_dir), certificate_stream.update_rollup, deliveries=3
    )
    return certificates.daily_estimates(lake.ct_rollup.read())


def brand_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for certificate DNS names that contain a protected brand.

    A certificate is usually issued before a phishing page goes live, so this is the earliest warning.
    """
    return _stream_certificates(
        Feeds(spark, data_dir), certificate_stream.raise_brand_alerts
    ).brand_alerts.read()


def zone_events_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated events ingested by the zone stream."""
    return (
        _stream_zone_events(Feeds(spark, data_dir))
        .zone_events.read()
        .drop("received_at", "event_date")
    )


def zone_event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and late arrivals per hour, topic and TLD."""
    lake = _stream_zone_events(Feeds(spark, data_dir), zone_stream.update_hourly_counts)
    return lake.hourly_event_counts.read().drop("month_start")


def zone_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's zone membership after applying all additions and removals.

    Events are ordered by event time, not arrival time. A removal takes precedence over an addition in the same second.
    """
    lake = _stream_zone_events(Feeds(spark, data_dir), zone_stream.update_zone_state)
    return zone_events.compute_zone_membership(lake.zone_state.read())


def registration_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of registrations whose names differ only in leading or trailing digits or in their TLD.

    A burst is a session of at least three names with no gap longer than 30 minutes.
    """
    lake = _stream_zone_events(
        Feeds(spark, data_dir), zone_stream.update_registration_sessions
    )
    return lake.registration_sessions.read().filter(f"domains >= {MIN_BURST_DOMAINS}")


def registration_certificate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both streams concurrently and return certificates observed within a day of domain registration."""
    feeds = Feeds(spark, data_dir)
    message_batches = replay.split_message_batches(
        feeds.table("zone_events"), DELIVERIES
    )
    certificate_batches = replay.split_certificate_batches(
        feeds.table("ct_certificates"), DELIVERIES
    )
    for messages, entries in zip(message_batches, certificate_batches, strict=True):
        active_queries = [
            _deliver_certificates(
                feeds.platform, entries, early_certificates.match_new_certificates
            ),
            _deliver_messages(
                feeds.platform, messages, early_certificates.match_new_registrations
            ),
        ]
        for query in active_queries:
            query.awaitTermination()
    return feeds.platform.lake.early_certificates.read().drop("observed_date")
