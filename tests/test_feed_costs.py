"""Tests for optimizations that reduce per-row cost and task skew in the daily run."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from apexwatch.environment import Platform
from apexwatch.functions.times import DATE_PARTITION_COLUMNS, date_partition_columns
from apexwatch.plans.context import Job
from apexwatch.session import TASK_SIZE_CONFIG, even_tasks
from apexwatch.sources import replay
from apexwatch.sources.tables import read_table
from apexwatch.storage.ledger import JobResult
from tests.support import Crash, crash, make_df, may, get_physical_plan, tuples


def test_date_partition_columns_are_zero_padded_without_string_split():
    days = [
        date.min,
        date(999, 12, 31),
        date(1000, 1, 1),
        date(2024, 2, 29),
        *map(may, range(366)),
        date.max,
    ]
    result_df = (
        make_df("seen DATE", [(day,) for day in (None, *days)])
        .repartition(2)
        .withColumns(date_partition_columns("seen"))
    )
    assert tuples(result_df, *DATE_PARTITION_COLUMNS) == [
        (None, None, None),
        *(tuple(str(day).split("-")) for day in days),
    ]
    assert "split" not in get_physical_plan(result_df).lower()


def test_landed_measurements_have_no_dictionary_encoding_or_statistics(
    platform, odd_dir, tmp_path
):
    replay.land_measurements(
        read_table(platform.spark, odd_dir, "dns_measurements"), platform.landing
    )
    column_chunks = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in tmp_path.glob("landing/dns/**/*.parquet")
    ]
    assert {
        (chunk.has_dictionary_page, chunk.is_stats_set) for chunk in column_chunks
    } == {(False, False)}


def test_job_balances_tasks_when_file_sizes_are_skewed(spark, odd_dir, tmp_path):
    row_counts = [100_000] * 8 + [1] * 64
    rng = np.random.default_rng(0)
    (input_dir := tmp_path / "days").mkdir()
    for i, row_count in enumerate(row_counts):
        pq.write_table(
            pa.table({"value": rng.random(row_count)}), input_dir / f"{i}.parquet"
        )
    untuned_session = spark.newSession()
    untuned_session.conf.set("spark.sql.files.minPartitionNum", "8")

    def get_max_partition_rows(run):
        partition_counts_df = (
            run.platform.spark.read.parquet(str(input_dir))
            .groupBy(F.spark_partition_id())
            .count()
        )
        return JobResult(partition_counts_df.agg(F.max("count")).first()[0])

    platform = Platform(
        untuned_session, str(tmp_path / "lake"), str(tmp_path / "landing"), odd_dir
    )
    assert (
        Job("scan", get_max_partition_rows)(platform, may(29)).output_rows
        < sum(row_counts) / 2
    )


def test_task_size_config_respects_session_overrides_and_is_reverted_on_error(spark):
    session = spark.newSession()
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(max_bytes_key, "1g")
    original_conf = session.conf.getAll
    with pytest.raises(Crash), even_tasks(session):
        assert session.conf.getAll == {
            **original_conf,
            **TASK_SIZE_CONFIG,
            max_bytes_key: "1g",
        }
        crash()
    assert session.conf.getAll == original_conf
