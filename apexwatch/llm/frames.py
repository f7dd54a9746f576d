"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.operators.components import connected_components
from apexwatch.operators.joins import broadcast_if_small, lookup_join
from apexwatch.scratch import materialize


def null_safe_key(column: Column | str) -> Column:
    """Build a null-safe join key that keeps null distinct from the empty string."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def hash_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by the hash of ``key_col``, regardless of partitioning.

    Prefilters to slightly more than ``max_rows`` rows, because the limit merges all tasks' candidates in one task.
    """
    key_hash = F.xxhash64(F.lit("sample"), key_col)
    fraction = (1.2 * max_rows + 30) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop all rows whose ``doc_id`` is in ``excluded_docs``. The anti join is null-safe, so null IDs match."""
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component as ``component_id``.

    ``edges`` has the columns ``a`` and ``b``. The result is materialized.
    """
    components = connected_components(edges)
    component_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return materialize(
        lookup_join(components, component_ids, ["component"]).select(
            "node", "component_id"
        )
    )
