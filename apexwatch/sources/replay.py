"""Replay archived feed tables into a landing zone, for backfills and test runs.

Rows are written in each publisher's delivery layout. No rows are added, modified or dropped.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apexwatch.functions.times import (
    DATE_PARTITION_COLUMNS,
    date_partition_columns,
    utc_day,
)
from apexwatch.operators.joins import broadcast_if_small
from apexwatch.session import run_concurrently, even_tasks, under_settings
from apexwatch.sources.landing import DatePartitionedFeed, LandingZone
from apexwatch.sources.tables import read_table
from apexwatch.storage.folder import PARQUET_OPTIONS, FULL_SCAN_PARQUET_OPTIONS

# Maximum number of concurrent file writers per task, and the buffer size for each.
OPEN_FILES = 100
_OPEN_FILE_OPTIONS = {**FULL_SCAN_PARQUET_OPTIONS, "parquet.block.size": str(4 << 20)}


def _with_date_partitions(rows: DataFrame, feed: DatePartitionedFeed) -> DataFrame:
    return rows.withColumns(date_partition_columns(feed.date_column)).drop(
        feed.date_column
    )


def _write(filed: DataFrame, feed: DatePartitionedFeed, **options: str) -> None:
    writer = filed.write.options(**PARQUET_OPTIONS, **feed.options).options(**options)
    writer.save(
        feed.folder.path,
        format=feed.file_format,
        mode="append",
        partitionBy=[*feed.keys, *DATE_PARTITION_COLUMNS],
    )


def _write_partitioned_feed(rows: DataFrame, feed: DatePartitionedFeed) -> None:
    _write(
        _with_date_partitions(
            rows.hint("rebalance", *feed.keys, feed.date_column), feed
        ),
        feed,
    )


def land_measurements(
    measurements: DataFrame, landing: LandingZone, open_files: int = OPEN_FILES
) -> None:
    """Write one file per task, source and day, using concurrent writers to avoid a shuffle and a sort.

    Falls back to rebalancing by source and day if any task would need ``open_files`` files or more.
    """
    rows = measurements.withColumnRenamed("as_number", "as")
    feed = landing.dns
    output_files = rows.select(
        F.spark_partition_id().alias("task"), *feed.keys, feed.date_column
    ).distinct()
    if (
        output_files.groupBy("task")
        .count()
        .filter(F.col("count") >= open_files)
        .isEmpty()
    ):
        with under_settings(
            _with_date_partitions(rows, feed),
            {"spark.sql.maxConcurrentOutputFileWriters": str(open_files)},
        ) as partitioned_df:
            _write(partitioned_df, feed, **_OPEN_FILE_OPTIONS)
    else:
        _write_partitioned_feed(rows, feed)


def land_lists(lines: DataFrame, landing: LandingZone) -> None:
    _write_partitioned_feed(
        lines.withColumn("line", F.expr("string(line)")), landing.lists
    )


def land_zones(lines: DataFrame, landing: LandingZone) -> None:
    """Write one file per ``file_id``, sorted by ``line_no`` because a line may depend on earlier lines."""
    feed = landing.zones
    partition_columns = [*feed.keys, *DATE_PARTITION_COLUMNS, "file_id"]
    partitioned_df = _with_date_partitions(
        lines.repartition(*feed.keys, feed.date_column, "file_id"), feed
    )
    # Spark can only split output by directory, so stage the files by file_id and then move them to their date partition.
    staging = feed.folder.temporary_child("_staging")
    sorted_df = partitioned_df.sortWithinPartitions(
        *partition_columns, "line_no"
    ).select(*partition_columns, "line")
    sorted_df.write.options(**feed.options).partitionBy(*partition_columns).mode(
        "append"
    ).text(staging.path)
    for path in feed.folder.glob(
        f"{staging.path.rpartition('/')[2]}/{'*/' * len(partition_columns)}part-*"
    ):
        _, *partition_dirs, file_id, file_name = path.split("/")
        (feed.folder / "/".join(partition_dirs)).create()
        feed.folder.rename(
            path,
            "/".join([*partition_dirs, f"{file_id.replace('=', '-')}-{file_name}"]),
        )


def land_ranking(lines: DataFrame, landing: LandingZone) -> None:
    _write_partitioned_feed(lines, landing.ranking)


def land_delegations(lines: DataFrame, landing: LandingZone) -> None:
    _write_partitioned_feed(
        lines.filter("feed = 'delegated'").drop("feed"), landing.delegations
    )


def land_whois(lines: DataFrame, landing: LandingZone) -> None:
    _write_partitioned_feed(lines.filter("feed = 'whois'").drop("feed"), landing.whois)


def land_answers(answers: DataFrame, landing: LandingZone) -> None:
    _write_partitioned_feed(
        answers.withColumn("observed_date", utc_day("observed_at")), landing.answers
    )


def land_ptr_answers(answers: DataFrame, landing: LandingZone) -> None:
    _write_partitioned_feed(
        answers.withColumn("observed_date", utc_day("observed_at")), landing.ptr_answers
    )


def land_certificates(entries: DataFrame, landing: LandingZone) -> None:
    entries.write.options(**PARQUET_OPTIONS).parquet(
        landing.certificates.folder.path, mode="append"
    )


def land_leaves(leaves: DataFrame, landing: LandingZone) -> None:
    leaves.write.options(**PARQUET_OPTIONS).parquet(
        landing.leaves.folder.path, mode="append"
    )


def land_zone_messages(messages: DataFrame, landing: LandingZone) -> None:
    messages.write.options(**PARQUET_OPTIONS).parquet(
        landing.zone_messages.folder.path, mode="append"
    )


def land_registries(lines: DataFrame, landing: LandingZone) -> None:
    land_delegations(lines, landing)
    land_whois(lines, landing)


LANDERS = {
    "dns_measurements": land_measurements,
    "apex_list_lines": land_lists,
    "zone_lines": land_zones,
    "ranking_lines": land_ranking,
    "registry_lines": land_registries,
    "resolver_answers": land_answers,
    "ptr_answers": land_ptr_answers,
    "ct_certificates": land_certificates,
    "zone_events": land_zone_messages,
}


def land_tables(
    spark: SparkSession,
    data_dir: str,
    landing: LandingZone,
    names: Collection[str] = tuple(LANDERS),
) -> None:
    """Replay the named tables from ``data_dir`` concurrently."""
    with even_tasks(spark):
        run_concurrently(
            spark,
            *(
                partial(LANDERS[name], read_table(spark, data_dir, name), landing)
                for name in names
            ),
        )


def split_certificate_batches(entries: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the entries into ``num_batches`` batches by index, simulating successive polls of each CT log."""
    index_bounds = entries.groupBy("ct_log_source").agg(
        F.expr("min(cert_index) AS lowest"), F.expr("max(cert_index) AS highest")
    )
    return _split_by_offset(
        entries.join(broadcast_if_small(index_bounds), "ct_log_source"),
        "cert_index",
        num_batches,
    )


def split_message_batches(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the zone messages into ``num_batches`` batches in arrival order."""
    min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
    messages_with_bounds = messages.withColumns(
        {"lowest": F.lit(min_id), "highest": F.lit(max_id)}
    )
    return _split_by_offset(messages_with_bounds, "message_id", num_batches)


def _split_by_offset(
    rows: DataFrame, offset_column: str, num_batches: int
) -> list[DataFrame]:
    """Split the rows into ``num_batches`` equal-width offset ranges between the ``lowest`` and ``highest`` columns."""
    relative_offset = (
        f"(double({offset_column}) - lowest) / (double(highest) - lowest + 1)"
    )
    batch_index = F.expr(
        f"least(floor({relative_offset} * {num_batches:d}), {num_batches - 1:d})"
    )
    return [
        rows.filter(batch_index == index).drop("lowest", "highest")
        for index in range(num_batches)
    ]
