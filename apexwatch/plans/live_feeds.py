"""Scheduled jobs that run the certificate and zone event streams until caught up, and archive certificates."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from apexwatch.plans.context import JobRun, job
from apexwatch.storage.ledger import JobResult
from apexwatch.storage.table import Table
from apexwatch.streaming import certificate_stream, zone_stream
from apexwatch.streaming.batches import BatchConsumer


def _run_until_caught_up(
    start_query: Callable[[], StreamingQuery], sink_table: Table
) -> JobResult:
    """Run a streaming query until it has processed all available data, and count the rows added to its sink."""
    existing_paths = {partition.path for partition in sink_table.pieces()}
    start_query().awaitTermination()
    return JobResult(
        sink_table.read(lambda partition: partition.path not in existing_paths).count()
    )


@job("ct_log_incremental_ingest", feeds=["certificates", "leaves"])
def ingest_certificates(
    run: JobRun,
    raw_leaves: bool = False,
    followers: Sequence[BatchConsumer] = certificate_stream.FOLLOWERS,
) -> JobResult:
    """Ingest the CT log entries that have landed since the last run. Reports the number of new observations."""
    start_query = partial(
        certificate_stream.start, run.platform, followers, raw_leaves=raw_leaves
    )
    return _run_until_caught_up(start_query, run.lake.certificates.hot)


@job("zone_events_stream_ingest", feeds=["zone_messages"])
def ingest_zone_events(
    run: JobRun, followers: Sequence[BatchConsumer] = zone_stream.FOLLOWERS
) -> JobResult:
    """Ingest the zone events that have landed since the last run. Reports the number of new events."""
    return _run_until_caught_up(
        partial(zone_stream.start, run.platform, followers), run.lake.zone_events
    )


@job("ct_archive", follows=[ingest_certificates])
def archive_certificates(run: JobRun) -> JobResult:
    """Move certificate observations from before the run date to the archive."""
    archived_days = run.lake.certificates.archive_before(run.day)
    return JobResult(
        run.lake.certificates.read(archived_days).count(),
        details={"days": list(map(str, archived_days))},
    )
