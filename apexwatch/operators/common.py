"""DataFrame helpers shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, col_name: str, expr: Column | str) -> DataFrame:
    """Set a column to an expensive expression so that downstream filters do not re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression at every reference.
    Filters are not pushed below a generator, so the value is exploded from a single-element array.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def filter_non_empty(df: DataFrame, col_name: str) -> DataFrame:
    """Keep rows where a computed string column is neither null nor empty.

    Rows are dropped with a generator. A filter would be pushed below the projection and propagated to the
    other side of any join on the column, re-evaluating the expression in each place.
    """
    return df.withColumn(
        col_name, F.expr(f"explode(if({col_name} != '', array({col_name}), NULL))")
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, breaking ties by the highest values in the other columns."""
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *other_cols)).alias("latest")
    )
    return latest.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``position``.

    Groups are limited within each input partition first, so a skewed group is small by the time a single task
    ranks it. Spark does this automatically, but only up to ``windowGroupLimitThreshold``.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_position = F.row_number().over(
            Window.partitionBy(*keys, "task").orderBy(*order_by)
        )
        ranked = df.withColumn("task", F.spark_partition_id()).withColumn(
            "position", local_position
        )
        df = ranked.filter(f"position <= {n:d}").select(*df.columns)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n:d}")


def filter_latest_day(df: DataFrame, date_col: str = "observed_date") -> DataFrame:
    """Keep rows from the most recent date."""
    return df.filter(F.col(date_col) == df.agg(F.max(date_col)).scalar())


def filter_snapshot(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows matching the given column values, such as one TLD or basis on one day."""
    for name, value in filters.items():
        df = df.filter(F.col(name) == F.lit(value))
    return df


def compare_sets(**dfs: DataFrame) -> DataFrame:
    """Return the distinct rows of all inputs, with one membership flag per input, named after its keyword."""
    tagged = [
        df.withColumn("side", F.lit(index)) for index, df in enumerate(dfs.values())
    ]
    flags = [
        F.expr(f"bool_or(side = {index}) AS {name}") for index, name in enumerate(dfs)
    ]
    return union_all(tagged).groupBy(*tagged[0].columns[:-1]).agg(*flags)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep the query plan shallow."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
