"""Range partitioning with a row layout that reduces shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shuffled rows store an offset per string. With low-cardinality columns first, most offsets repeat and compress well.
_LOW_CARDINALITY_COLUMNS = (
    "observed_date",
    "source",
    "basis",
    "country",
    "asn",
    "asn_name",
    "ip_prefix",
)
_HIGH_CARDINALITY_COLUMNS = ("response", "apex", "query_name")


def repartition_by_range(rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition by ``sort_columns``. A query name equal to its apex is encoded as a flag during the shuffle."""
    trailing_columns = [
        name for name in _HIGH_CARDINALITY_COLUMNS if name in rows.columns
    ]
    leading_columns = [
        name
        for name in (*_LOW_CARDINALITY_COLUMNS, *rows.columns)
        if name in rows.columns and name not in trailing_columns
    ]
    encoded = {name: name for name in (*leading_columns, *trailing_columns)}
    decoded = {name: name for name in rows.columns}
    if {"apex", "query_name"} <= set(rows.columns) and "query_name" not in sort_columns:
        encoded = {"is_apex": F.expr("query_name <=> apex AS is_apex"), **encoded}
        encoded["query_name"] = F.expr("nullif(query_name, apex) AS query_name")
        decoded["query_name"] = F.expr("if(is_apex, apex, query_name) AS query_name")
    # Use the input partition ID as a tiebreaker, so that heavily skewed keys can be split across ranges.
    return (
        rows.select(*encoded.values())
        .repartitionByRange(*sort_columns, F.spark_partition_id())
        .select(*decoded.values())
    )
