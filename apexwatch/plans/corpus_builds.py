"""Jobs that publish snapshots of domain documents from ccTLD lists and zone files."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.environment import Platform
from apexwatch.operators import corpus_reports, documents, snapshots, zones
from apexwatch.operators.common import union_all
from apexwatch.operators.publications import LOOKBACK_DAYS
from apexwatch.plans.context import JobError, JobRun, load_with_failure_isolation, job
from apexwatch.scratch import materialize
from apexwatch.session import run_concurrently
from apexwatch.sources.landing import FeedPartition, get_latest_partitions
from apexwatch.storage.lake import DataLake, to_quarantine_records
from apexwatch.storage.ledger import JobResult
from apexwatch.storage.table import TablePartition, build_partition_filter


@job("cctld_corpus_weekly_build", feeds=["lists"])
def build_list_corpus(
    run: JobRun,
    tlds: Collection[str] | None = None,
    look_back: int = LOOKBACK_DAYS,
    skip_publishing: bool = False,
) -> JobResult:
    """Store the latest list for each ccTLD and publish it as that TLD's snapshot for the run date."""
    feed_partitions = run.landing.lists.publications()
    target_tlds = set(tlds or (partition.source for partition in feed_partitions))
    if not target_tlds:
        raise JobError(f"no TLD has a list under {run.landing.lists.folder.path}")
    latest_by_tld = get_latest_partitions(
        (partition for partition in feed_partitions if partition.source in target_tlds),
        run.day,
        look_back,
    )

    lines_df = run.landing.read_list_lines(latest_by_tld.values()).withColumn(
        "list_date", F.lit(run.day)
    )
    # Gzip files are not splittable and are each read by a single task, so rebalance before parsing.
    stored_df = run.lake.apex_lists.replace(
        documents.parse_listed_names(lines_df.hint("rebalance")).distinct()
    )
    if not skip_publishing:
        stored_df = run.lake.corpus.publish(snapshots.build_list_documents(stored_df))
    return JobResult(
        stored_df.count(),
        details={"tlds_without_data": sorted(target_tlds - latest_by_tld.keys())},
    )


@job("zone_corpus_daily_build", feeds=["zones"])
def build_zone_corpus(
    run: JobRun,
    exclude: Collection[str] = (),
    keep: int = snapshots.RETAINED_SNAPSHOTS,
    short_form: bool = False,
) -> JobResult:
    """Parse the day's zone files, publish a snapshot per TLD with new domains flagged, and prune old snapshots.

    Failed TLDs are reported after the others are published. A retry processes only unpublished TLDs.
    Lines that depend on preceding lines require a shuffle, so they are quarantined unless ``short_form`` is set.
    """
    corpus = run.lake.corpus

    def is_run_date_snapshot(partition: TablePartition) -> bool:
        return partition.feed == "zone" and partition.index_date == run.day

    feed_partitions = [
        partition
        for partition in run.landing.zones.publications()
        if partition.source not in exclude
    ]
    previous_attempts = run.lake.ledger.attempts(run.job, run.day)
    needs_reparse = any(
        attempt.scope.get("short_form", False) < short_form
        for attempt in previous_attempts
    )
    completed_tlds = (
        set()
        if run.forced or needs_reparse
        else {partition.tld for partition in corpus.table.pieces(is_run_date_snapshot)}
    )
    pending_tlds = {
        partition.source for partition in feed_partitions if partition.day == run.day
    } - completed_tlds
    failures = load_with_failure_isolation(
        pending_tlds,
        lambda tlds: _publish_zones(
            run,
            [partition for partition in feed_partitions if partition.source in tlds],
            short_form,
        ),
    )
    corpus.prune(keep)
    refresh_statistics(run.lake)
    if failures:
        raise JobError(f"zones were not published: {failures}")
    return JobResult(
        corpus.table.read(is_run_date_snapshot).count(),
        details={"built": sorted(pending_tlds), "skipped": sorted(completed_tlds)},
    )


CORPUS_BUILDS = (build_list_corpus, build_zone_corpus)


def refresh_statistics(lake: DataLake) -> DataFrame:
    """Recompute the per-TLD statistics from the current documents, overwrite the table and return the result."""
    return lake.corpus_statistics.replace(
        corpus_reports.statistics(lake.corpus.current())
    )


def store_zone_records(
    platform: Platform,
    lines_df: DataFrame,
    reloaded_partitions: Collection[FeedPartition] = (),
) -> DataFrame:
    """Parse numbered zone lines, store the records and quarantine rejected lines. Returns the stored records."""
    lake = platform.lake
    overwrite_keys = {
        (partition.source, partition.day) for partition in reloaded_partitions
    }
    parsed_df = zones.parse_records(lines_df, platform.suffixes)
    rejected_df = to_quarantine_records(
        zones.get_rejected_lines(lines_df),
        content="line",
        day="snapshot_date",
        source="tld",
        file="file",
        position="line_no",
    )
    stored_df, _ = run_concurrently(
        platform.spark,
        lambda: lake.zone_records.replace(
            parsed_df,
            lambda partition: (partition.tld, partition.snapshot_date)
            in overwrite_keys,
        ),
        lambda: lake.rejects["zones"].replace(
            rejected_df,
            lambda partition: (partition.source, partition.day) in overwrite_keys,
        ),
    )
    return stored_df


def _read_zones(
    run: JobRun, feed_partitions: Collection[FeedPartition], short_form: bool
) -> DataFrame:
    lines_df = run.landing.read_zone_lines(feed_partitions)
    return zones.expand_short_form_lines(lines_df) if short_form else lines_df


def _publish_zones(
    run: JobRun, feed_partitions: Sequence[FeedPartition], short_form: bool
) -> None:
    current_partitions = [
        partition for partition in feed_partitions if partition.day == run.day
    ]
    zone_records_df, (previous_names_df, baseline_tlds) = run_concurrently(
        run.platform.spark,
        lambda: store_zone_records(
            run.platform,
            _read_zones(run, current_partitions, short_form),
            current_partitions,
        ),
        lambda: _get_previous_names(run, feed_partitions, short_form),
    )
    documents_df = snapshots.build_zone_documents(
        zones.roll_up_by_apex(zone_records_df)
    )
    run.lake.corpus.publish(
        snapshots.mark_new(documents_df, previous_names_df, baseline_tlds)
    )


def _get_previous_names(
    run: JobRun, feed_partitions: Sequence[FeedPartition], short_form: bool
) -> tuple[DataFrame, set[str]]:
    """Return each TLD's domain names from its latest non-empty prior date, and the TLDs that have such a baseline.

    The baseline is normally the last published snapshot. Newer files that were never processed, for example on a
    first run or after an outage, take precedence and are tried in descending date order.
    """
    tlds = {partition.source for partition in feed_partitions}
    table = run.lake.corpus.table
    previous_snapshots = [
        partition
        for partition in table.pieces(build_partition_filter(feed=["zone"], tld=tlds))
        if partition.index_date < run.day
    ]
    latest_snapshots = {
        tld: partitions[0]
        for tld, partitions in snapshots.group_snapshots_by_tld(
            previous_snapshots
        ).items()
    }

    def is_unprocessed(partition: FeedPartition) -> bool:
        snapshot_date = (
            latest_snapshots[partition.source].index_date
            if partition.source in latest_snapshots
            else date.min
        )
        return snapshot_date < partition.day < run.day

    candidates, name_dfs, tlds_from_files = (
        set(filter(is_unprocessed, feed_partitions)),
        [],
        set(),
    )
    while candidates:
        latest_partitions = {
            partition.source: partition for partition in sorted(candidates)
        }.values()
        records_df = zones.filter_delegation_records(
            zones.parse_records(
                _read_zones(run, latest_partitions, short_form), run.suffixes
            )
        )
        name_dfs.append(
            materialize(records_df.selectExpr("tld", "apex AS fqdn").distinct())
        )
        tlds_from_files.update(
            tld for [tld] in name_dfs[-1].select("tld").distinct().collect()
        )
        candidates = {
            partition
            for partition in candidates.difference(latest_partitions)
            if partition.source not in tlds_from_files
        }

    snapshots_df = table.read_pieces(
        [
            partition
            for tld, partition in latest_snapshots.items()
            if tld not in tlds_from_files
        ]
    )
    return (
        union_all([snapshots_df.select("tld", "fqdn"), *name_dfs]),
        tlds_from_files | latest_snapshots.keys(),
    )
