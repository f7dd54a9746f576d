"""Join the certificate and zone streams to detect domains that get a certificate shortly after registration.

Each stream joins its new rows to the other's stored rows for the same and adjacent dates, so data can arrive in any
order and arbitrarily late. Both write to the same table, so they must run sequentially or in the same application.
"""

import threading
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from apexwatch.environment import Platform
from apexwatch.operators import zone_events
from apexwatch.storage.lake import DataLake
from apexwatch.storage.table import build_partition_filter
from apexwatch.streaming.batches import MicroBatch

_MATCH_KEY_COLUMNS = ["name", "registered_at", "ct_log_source", "cert_index"]

_write_lock = threading.Lock()


def match_new_certificates(platform: Platform, arrival: MicroBatch) -> None:
    """Join a batch of new observations to the stored registrations."""
    lake = platform.lake
    dates = _with_adjacent_days(arrival.days)
    if partitions := lake.zone_events.pieces(
        build_partition_filter(topic=[zone_events.REGISTRATION_TOPIC], event_date=dates)
    ):
        _append_new_matches(
            lake,
            lake.zone_events.read_pieces(partitions),
            arrival.fresh,
            dates,
            arrival.batch,
        )


def match_new_registrations(platform: Platform, arrival: MicroBatch) -> None:
    """Join a batch of new registrations to the stored observations."""
    lake = platform.lake
    dates = _with_adjacent_days(arrival.days)
    _append_new_matches(
        lake, arrival.fresh, lake.certificates.read(dates), dates, arrival.batch
    )


def _with_adjacent_days(dates: Iterable[date]) -> set[date]:
    return {
        day + timedelta(offset)
        for day in dates
        if date.min < day < date.max
        for offset in (-1, 0, 1)
    }


def _append_new_matches(
    lake: DataLake,
    events_df: DataFrame,
    observations_df: DataFrame,
    dates: set[date],
    batch_id: str,
) -> None:
    matches_df = zone_events.early_certificates(
        zone_events.filter_registrations(events_df), observations_df
    )
    with _write_lock:
        # The other stream may have written the same match between this stream's store and join steps.
        existing_df = lake.early_certificates.read(
            lambda partition: partition.observed_date in dates
            and partition.load != batch_id
        )
        lake.early_certificates.append(
            matches_df.join(existing_df, _MATCH_KEY_COLUMNS, "left_anti"), batch_id
        )
