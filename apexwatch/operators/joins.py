"""Join helpers for skewed data, where one join key accounts for a large share of the rows."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.scratch import materialize

BROADCAST_BYTES = 16 << 20

# Keys with fewer rows than this are not worth salting, regardless of their share of the table.
MIN_HOT_ROWS = 10_000


def size_in_bytes(materialized: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame. Its size on disk can be orders of magnitude smaller."""
    row_bytes = F.lit(8 + 8 * len(materialized.columns))
    for name, dtype in materialized.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += F.coalesce(
                F.octet_length(materialized[name].cast("string")), F.lit(0)
            )
    return materialized.agg(F.sum(row_bytes)).first()[0] or 0


def with_join_hint(materialized: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame, or a sort-merge hint if it exceeds ``max_bytes``."""
    threshold = BROADCAST_BYTES if max_bytes is None else max_bytes
    return (
        F.broadcast(materialized)
        if size_in_bytes(materialized) <= threshold
        else materialized.hint("merge")
    )


def broadcast_if_small(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialize a narrow summary and choose its join strategy from its measured size.

    Relying on its own estimates, Spark would shuffle a table before discovering that its summary is small, or
    broadcast exploded rows whose count it underestimates.
    """
    return with_join_hint(materialize(rows), max_bytes)


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose skewed partitions AQE can always split, at no extra cost when there is no skew.

    Spark splits a skewed partition only when both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. Neither holds next to an aggregation on the same keys, which is the
    usual case here. Adding a hash of the keys as an extra join key forces dedicated shuffles for the join.
    """
    return (
        _with_key_hash(rows, keys)
        .join(_with_key_hash(lookup, keys), ["key_hash", *keys], how)
        .drop("key_hash")
    )


class HotKeys:
    """Detect hot keys in ``materialized`` and salt joins to spread each key over as many tasks as it needs.

    By default, a key is hot if its row count exceeds both ``MIN_HOT_ROWS`` and half the average per shuffle
    partition. This caps the number of hot keys at twice the partition count, regardless of table size.
    """

    def __init__(
        self,
        materialized: DataFrame,
        keys: Sequence[str],
        rows_per_task: int | None = None,
    ):
        spark = materialized.sparkSession
        max_keys = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        # The rollup adds the total row count under a null key.
        counts = dict(
            _with_key_hash(materialized, keys)
            .rollup("key_hash")
            .count()
            .orderBy(F.desc("count"))
            .take(max_keys + 1)
        )
        total_rows = counts.pop(None, 0)
        limit = rows_per_task or max(total_rows / max_keys, MIN_HOT_ROWS)
        hot_keys = [
            {"key_hash": key, "salts": math.ceil(n / limit)}
            for key, n in counts.items()
            if n > limit
        ]
        self._keys = keys
        self._salts = (
            F.broadcast(spark.createDataFrame(pa.Table.from_pylist(hot_keys)))
            if hot_keys
            else None
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with hot keys salted and their lookup rows replicated per salt. Right and full joins are unsupported."""
        if self._salts is None:
            return skew_join(rows, lookup, self._keys, how)
        num_salts = F.expr("coalesce(salts, 1)")
        hashable_columns = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        salted = self._with_salts(rows).withColumn(
            "salt", F.pmod(F.xxhash64(*hashable_columns), num_salts)
        )
        replicated = self._with_salts(lookup).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, ["key_hash", "salt", *self._keys], how).drop(
            "key_hash", "salt", "salts"
        )

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        return _with_key_hash(rows, self._keys).join(self._salts, "key_hash", "left")


def salted_join(
    materialized: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Salt and join on inherently skewed keys, such as hosts. Reads ``materialized`` twice, first to find hot keys."""
    return HotKeys(materialized, keys).join(materialized, lookup, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a materialized lookup, using a broadcast join if it is small and a salted join otherwise."""
    if size_in_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup.hint("merge"), keys, how)


def filter_new_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in the much larger ``existing`` table.

    An anti-join can broadcast only its right side, so it would shuffle the whole table. A semi-join first
    reduces the table to the incoming keys, which requires only a scan when the batch is small.
    """
    matched_keys = existing.select(*keys).join(
        rows.select(*keys), list(keys), "left_semi"
    )
    return rows.join(matched_keys, list(keys), "left_anti")


def build_range_filter(
    batch: DataFrame, name: str, gap: int, max_ranges: int = 32
) -> Column:
    """Build a data-skipping predicate that matches every value in the batch's integer column ``name``.

    It has at most ``max_ranges`` ranges, split at the widest gaps. Gaps narrower than ``gap`` may not be detected.
    """
    buckets = batch.groupBy(F.expr(f"{name} div {gap:d}")).agg(
        F.min(name).alias("low"), F.max(name).alias("high")
    )
    lows, highs = (
        sorted(bounds.to_pylist())
        for bounds in buckets.select("low", "high").toArrow().columns
    )
    splits = sorted(
        sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])[
            : max_ranges - 1
        ]
    )
    ranges = zip([0, *splits], [*splits, len(lows)], strict=True) if lows else []
    return reduce(
        or_,
        (F.col(name).between(lows[start], highs[end - 1]) for start, end in ranges),
        F.lit(False),
    )


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn("key_hash", F.xxhash64(*keys))
