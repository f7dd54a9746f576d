"""Tests for replaying the archived DNS feed into a landing directory."""

import pytest
from pyspark.sql import SparkSession

from apexwatch.session import under_settings
from apexwatch.sources import replay
from apexwatch.sources.tables import read_table
from tests.support import get_physical_plan, settings, tuples


@pytest.mark.parametrize(
    ("open_files", "shuffled"), [(replay.OPEN_FILES, False), (2, True)]
)
def test_replay_shuffles_only_when_task_would_exceed_open_file_limit(
    platform, odd_dir, monkeypatch, open_files, shuffled
):
    original_write, plans = replay._write, []

    def capture_plan_and_write(df, feed, **options):
        plans.append(get_physical_plan(df))
        original_write(df, feed, **options)

    monkeypatch.setattr(replay, "_write", capture_plan_and_write)
    source_df = read_table(platform.spark, odd_dir, "dns_measurements")
    landing = platform.landing
    replay.land_measurements(source_df, landing, open_files)
    assert ["Exchange" in plan for plan in plans] == [shuffled]
    assert tuples(
        landing.read_measurements(landing.dns.publications()), *source_df.columns
    ) == tuples(source_df)


def test_scoped_settings_inherit_session_config_without_modifying_it(spark):
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    timezone_key = "spark.sql.session.timeZone"
    with settings({timezone_key: "Asia/Kathmandu"}), under_settings(
        spark.range(3), {writers_key: "7"}
    ) as df:
        assert [
            df.sparkSession.conf.get(key) for key in (writers_key, timezone_key)
        ] == ["7", "Asia/Kathmandu"]
        assert tuples(df) == [(0,), (1,), (2,)]
        assert (
            spark.conf.get(writers_key)
            == SparkSession.active().conf.get(writers_key)
            == "0"
        )
    assert not [
        view
        for view in spark.catalog.listTables("global_temp")
        if view.name.startswith("rows_")
    ]
