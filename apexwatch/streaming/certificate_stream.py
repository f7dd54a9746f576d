"""Streaming ingestion of certificate log entries and updates to their downstream tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apexwatch.environment import Platform
from apexwatch.functions.times import utc_day
from apexwatch.operators import brands, certificates, leaves
from apexwatch.storage.lake import to_quarantine_records
from apexwatch.storage.table import build_partition_filter
from apexwatch.streaming.batches import (
    MicroBatch,
    BatchConsumer,
    notify_consumers,
    start_foreach_batch,
)
from apexwatch.streaming.early_certificates import match_new_certificates


def update_rollup(platform: Platform, arrival: MicroBatch) -> None:
    """Add the batch's partial aggregates to the rollup for each affected date, regardless of its age."""
    platform.lake.ct_rollup.add(
        certificates.rollup_states(arrival.fresh), arrival.batch
    )


def update_certified_values(platform: Platform, arrival: MicroBatch) -> None:
    """Add the batch's names, networks, countries and addresses to each domain's known values."""
    platform.lake.certified_values.add(
        certificates.certified_values(arrival.fresh), arrival.batch
    )


def raise_brand_alerts(platform: Platform, arrival: MicroBatch) -> None:
    """Create an alert in the first batch where a name matches a brand. Later matches update the alert."""
    platform.lake.brand_alerts.add(
        brands.certificate_alerts(arrival.fresh, platform.brand_terms), arrival.batch
    )


FOLLOWERS = (
    update_rollup,
    update_certified_values,
    raise_brand_alerts,
    match_new_certificates,
)


def start(
    platform: Platform,
    followers: Sequence[BatchConsumer] = FOLLOWERS,
    *,
    raw_leaves: bool = False,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that stores one observation per name in each new entry and passes them to downstream consumers.

    Input entries are already decoded unless ``raw_leaves`` is set, in which case they are in the logs' raw format.
    Malformed leaves are quarantined by source log and landing date.
    """
    lake = platform.lake
    landing = platform.landing
    suffixes = platform.suffixes
    cert_log = lake.certificates

    def process_batch(entries_df: DataFrame, batch_id: str) -> None:
        new_df = cert_log.store(
            certificates.extract_observations(
                cert_log.unseen(entries_df, batch_id), suffixes
            ),
            batch_id,
        )
        dates = frozenset(
            partition.observed_date
            for partition in cert_log.hot.pieces(
                build_partition_filter(load=[batch_id])
            )
        )
        notify_consumers(
            followers,
            platform,
            MicroBatch(
                batch_id, certificates.deduplicate_entries(entries_df), new_df, dates
            ),
        )

    def process_leaf_batch(decoded_df: DataFrame, batch_id: str) -> None:
        malformed_df = decoded_df.filter("entry_type = 'malformed'")
        location_columns = {
            "source": "ct_log_source",
            "day": "landed_on",
            "position": "cert_index",
        }
        lake.rejects["leaves"].append(
            to_quarantine_records(
                malformed_df, content="as_served", **location_columns
            ),
            batch_id,
        )
        process_batch(leaves.to_log_entries(decoded_df), batch_id)

    if not raw_leaves:
        entries_df = landing.certificates.read_stream(files_per_batch)
        return start_foreach_batch(
            entries_df,
            lake.checkpoint("certificates"),
            process_batch,
            every,
            cache=False,
        )
    lineage_columns = {
        "as_served": F.col("leaf_input"),
        "landed_on": utc_day("_metadata.file_modification_time"),
    }
    decoded_df = leaves.decode_leaves(
        landing.leaves.read_stream(files_per_batch).withColumns(lineage_columns)
    )
    return start_foreach_batch(
        decoded_df, lake.checkpoint("leaves"), process_leaf_batch, every, cache=True
    )
