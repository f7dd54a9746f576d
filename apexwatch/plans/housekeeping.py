"""Compaction job for the small files written by batch loads and streams."""

from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from apexwatch.plans.context import JobRun, job
from apexwatch.session import run_concurrently
from apexwatch.storage.ledger import JobResult
from apexwatch.storage.table import Table, build_partition_filter
from apexwatch.streaming.batches import get_replayable_batches


def fold(table: Table, reduce: Callable[[DataFrame], DataFrame] = lambda df: df) -> int:
    """Compact each partition that is fragmented across several writes, and return the number of fragments merged.

    A stream's latest micro-batch is excluded because a restart may replay it. Sorted tables are range-partitioned
    by key here, since their loads skip that step to avoid a shuffle.
    """
    fragments = table.pieces()
    replayable_batches = get_replayable_batches(fragment.load for fragment in fragments)
    eligible_fragments = [
        fragment for fragment in fragments if fragment.load not in replayable_batches
    ]
    fragment_counts = Counter(map(table.partition_of, eligible_fragments))
    to_compact = [
        fragment
        for fragment in eligible_fragments
        if fragment_counts[table.partition_of(fragment)] > 1
    ]
    if to_compact:
        target_table = replace(table, spread="ordered") if table.sort_by else table
        target_table.append(
            reduce(table.read_pieces(to_compact)),
            instead_of=build_partition_filter(
                path={fragment.path for fragment in to_compact}
            ),
        )
    return len(to_compact)


@job("fold_tables")
def fold_tables(run: JobRun) -> JobResult:
    """Merge each summary's partial aggregates and compact the streaming tables, without changing query results."""
    lake = run.lake
    compaction_tasks = [
        partial(fold, summary.partials, summary.reduce) for summary in lake.summaries()
    ]
    compaction_tasks += [partial(fold, table) for table in lake.streamed_tables()]
    return JobResult(
        0,
        details={
            "pieces_folded": sum(
                run_concurrently(run.platform.spark, *compaction_tasks)
            )
        },
    )
