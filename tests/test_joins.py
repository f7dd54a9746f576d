"""Join tests on a skewed table where one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql import functions as F

from apexwatch.operators.common import top_n_per_group
from apexwatch.operators.joins import (
    broadcast_if_small,
    filter_new_keys,
    salted_join,
    skew_join,
)
from tests.support import NO_BROADCAST_CONFIG, get_physical_plan, settings, tuples


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END AS key"
    return spark.range(0, 180_000, numPartitions=8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(1000).selectExpr("id div 2 AS key", "id AS value")
    assert tuples(salted_join(rows, lookup_df, ["key"], how)) == tuples(
        rows.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_without_aqe(rows):
    with settings(
        NO_BROADCAST_CONFIG
        | {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 40}
    ):
        joined_df = salted_join(rows, rows.groupBy("key").count(), ["key"])
        partition_sizes = tuples(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows")),
            "rows",
        )
    assert max(partition_sizes) < (30_000,)


def test_aqe_splits_skewed_partition_despite_aggregation_on_join_key(rows):
    low_threshold_config = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(NO_BROADCAST_CONFIG | low_threshold_config):
        max_values_df = skew_join(rows, rows.groupBy("key").count(), ["key"]).agg(
            F.max("count"), F.max("id")
        )
        assert tuples(max_values_df) == [(60_000, 179_999)]
    assert "skew=true" in get_physical_plan(max_values_df)


def test_broadcasts_only_within_size_limit(spark):
    with settings(NO_BROADCAST_CONFIG):
        for max_rows, is_broadcast in [(10, True), (9, False)]:
            joined_df = spark.range(100).join(
                broadcast_if_small(spark.range(10), 16 * max_rows), "id"
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
            assert joined_df.count() == 10


def test_filter_new_keys_does_not_shuffle_large_table(spark):
    new_keys_df = filter_new_keys(spark.range(-2, 3), spark.range(10**7), ["id"])
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(new_keys_df)
    assert tuples(new_keys_df) == [(-2,), (-1,)]


def test_aggregate_too_large_to_broadcast_is_not_recomputed(spark):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(50).groupBy("id").count(), 0), "id"
    )
    assert "Aggregate" not in get_physical_plan(joined_df)


def test_large_top_n_applies_per_partition_limit_first(spark):
    top_n_df = top_n_per_group(
        spark.range(9000).withColumn("key", F.lit(1)), ["key"], [F.desc("id")], 1001
    )
    assert "SPARK_PARTITION_ID" in get_physical_plan(top_n_df)
    assert tuples(top_n_df, "position", "id") == [
        (position, 9000 - position) for position in range(1, 1002)
    ]
