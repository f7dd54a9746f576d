"""Run a stream as micro-batches with exactly-once table updates.

The feeds deliver duplicates and data that is weeks late, and no late row may be lost. A watermark would drop
late rows, and state without one would grow unbounded. The streams are therefore stateless in Spark: each batch
is deduplicated against only the stored rows that could match it, and everything derived from its new rows is
mergeable. Each batch writes to every table under its own load name, so a replay overwrites the earlier attempt.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from apexwatch.environment import Platform
from apexwatch.scratch import scratch_scope
from apexwatch.session import run_concurrently


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's distinct valid rows (``delivered``), their dates, and the newly inserted rows (``fresh``)."""

    batch: str
    delivered: DataFrame
    fresh: DataFrame
    days: frozenset[date]


# Keeps one derived table in sync with a stream. It must be idempotent, since a batch can be replayed. It only
# receives batches processed while it is registered, so a lake should keep the consumers it started with.
BatchConsumer = Callable[[Platform, MicroBatch], None]


def format_batch_name(query_id: str, batch_id: int) -> str:
    """Return the load name for a batch. Names within a stream sort in batch order."""
    return f"{query_id}.{batch_id:012d}"


def get_replayable_batches(loads: Iterable[str]) -> set[str]:
    """Return the latest batch of each stream in ``loads``. Earlier batches are never replayed."""
    return set(
        {load.rpartition(".")[0]: load for load in sorted(loads) if load}.values()
    )


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_location: str,
    handler: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
    *,
    cache: bool,
) -> StreamingQuery:
    """Start a query that processes the available data and stops, or runs every ``trigger_interval`` (e.g. "1 minute").

    Each batch is read several times, so set ``cache`` if it is expensive to parse.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        try:
            with scratch_scope(batch_df.sparkSession):
                handler(
                    batch_df.persist() if cache else batch_df,
                    format_batch_name(query_id, batch_id),
                )
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_location
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def notify_consumers(
    consumers: Sequence[BatchConsumer], platform: Platform, batch: MicroBatch
) -> None:
    """Run the consumers concurrently on a micro-batch. Each consumer writes to its own tables."""
    run_concurrently(
        platform.spark, *(partial(consumer, platform, batch) for consumer in consumers)
    )


def collect_distinct_dates(
    rows: DataFrame, date_column: Column | str
) -> frozenset[date]:
    """Collect the distinct dates in a batch, which determine the stored partitions to deduplicate against."""
    return frozenset(day for [day] in rows.select(date_column).distinct().collect())
