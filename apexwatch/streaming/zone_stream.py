"""Streaming ingestion of registrations and zone changes, and updates to their downstream tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apexwatch.environment import Platform
from apexwatch.functions.times import utc_day
from apexwatch.operators import zone_events
from apexwatch.operators.joins import filter_new_keys, skew_join
from apexwatch.scratch import materialize
from apexwatch.session import run_concurrently
from apexwatch.storage.lake import to_quarantine_records
from apexwatch.storage.table import build_partition_filter
from apexwatch.streaming.batches import (
    MicroBatch,
    BatchConsumer,
    collect_distinct_dates,
    notify_consumers,
    start_foreach_batch,
)
from apexwatch.streaming.early_certificates import match_new_registrations

_EVENT_KEY = list(zone_events.EVENT_KEY)


def update_hourly_counts(platform: Platform, arrival: MicroBatch) -> None:
    """Add new events to the hourly counts by event time.

    An event stored as late is reclassified, at most once, if an on-time delivery of it is processed afterwards.
    """
    lake = platform.lake
    date_filter = build_partition_filter(event_date=arrival.days)
    on_time_df = zone_events.with_lateness(arrival.delivered).filter("NOT late")
    already_reclassified_df = lake.excused_events.read(
        lambda partition: date_filter(partition) and partition.load != arrival.batch
    )
    reclassified_df = (
        zone_events.with_lateness(lake.zone_events.read(date_filter))
        .filter("late")
        .join(on_time_df, _EVENT_KEY, "left_semi")
        .join(already_reclassified_df, _EVENT_KEY, "left_anti")
    )
    deltas_df = zone_events.compute_hourly_deltas(
        arrival.fresh, lake.excused_events.append(reclassified_df, arrival.batch)
    )
    lake.hourly_event_counts.add(deltas_df, arrival.batch)


def update_zone_state(platform: Platform, arrival: MicroBatch) -> None:
    """Upsert the batch's additions and removals into the per-name zone state."""
    platform.lake.zone_state.add(
        zone_events.to_zone_states(arrival.fresh), arrival.batch
    )


def update_first_registrations(platform: Platform, arrival: MicroBatch) -> None:
    """Merge in the batch's registrations, keeping the earliest for each domain."""
    platform.lake.first_registrations.add(
        zone_events.first_registrations(arrival.fresh), arrival.batch
    )


def update_registration_sessions(platform: Platform, arrival: MicroBatch) -> None:
    """Recompute only the sessions that the batch's new registrations start, extend or merge."""
    lake, gap = platform.lake, zone_events.BURST_GAP
    new_df = zone_events.with_session_slot(
        zone_events.filter_registrations(arrival.fresh)
    )
    [first_slot] = new_df.agg(F.min("slot")).first()
    if first_slot is None:
        return
    # The latest version of a session spans its superseded versions, so the partials can be used without merging.
    cutoff = F.timestamp_seconds(F.lit((first_slot - 1) * gap))
    recent_sessions_df = lake.registration_sessions.partials.read().filter(
        F.col("burst_end") >= cutoff
    )
    slots_df = materialize(zone_events.find_affected_slots(new_df, recent_sessions_df))
    dates = collect_distinct_dates(
        slots_df, utc_day(F.timestamp_seconds(F.col("slot") * gap))
    )
    stored_df = lake.zone_events.read(
        build_partition_filter(topic=[zone_events.REGISTRATION_TOPIC], event_date=dates)
    )
    registrations_df = zone_events.with_session_slot(
        zone_events.filter_registrations(stored_df)
    )
    affected_df = skew_join(
        registrations_df, slots_df, zone_events.SLOT_KEY, "left_semi"
    )
    lake.registration_sessions.add(
        zone_events.registration_sessions(affected_df), arrival.batch
    )


FOLLOWERS = (
    update_hourly_counts,
    update_zone_state,
    update_first_registrations,
    update_registration_sessions,
    match_new_registrations,
)


def start(
    platform: Platform,
    followers: Sequence[BatchConsumer] = FOLLOWERS,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and store valid events, quarantine invalid messages, and pass new events to downstream consumers."""
    lake, suffixes = platform.lake, platform.suffixes

    def quarantine_invalid(parsed_df: DataFrame, batch_id: str) -> None:
        invalid_df = parsed_df.filter("NOT valid").withColumn(
            "received_on", utc_day("received_at")
        )
        quarantine_df = to_quarantine_records(
            invalid_df, content="payload", day="received_on", position="message_id"
        )
        lake.rejects["zone_messages"].append(quarantine_df, batch_id)

    def store_events(
        valid_df: DataFrame, dates: frozenset[date], batch_id: str
    ) -> None:
        events_df = zone_events.deduplicate_events(valid_df)
        existing_df = lake.zone_events.read(
            lambda partition: partition.event_date in dates
            and partition.load != batch_id
        )
        new_df = lake.zone_events.append(
            suffixes.with_apex(
                filter_new_keys(events_df, existing_df, _EVENT_KEY), "name"
            ),
            batch_id,
        )
        notify_consumers(
            followers, platform, MicroBatch(batch_id, events_df, new_df, dates)
        )

    def process_batch(parsed_df: DataFrame, batch_id: str) -> None:
        valid_df = zone_events.get_valid_events(parsed_df)
        dates = collect_distinct_dates(valid_df, "event_date")
        run_concurrently(
            platform.spark,
            partial(quarantine_invalid, parsed_df, batch_id),
            partial(store_events, valid_df, dates, batch_id),
        )

    stream_df = zone_events.parse_messages(
        platform.landing.zone_messages.read_stream(files_per_batch)
    )
    return start_foreach_batch(
        stream_df, lake.checkpoint("zone_events"), process_batch, every, cache=True
    )
