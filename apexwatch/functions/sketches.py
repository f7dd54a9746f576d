"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches are exact and take only a few bytes.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch. Values are hashed first so empty strings are not skipped."""
    return F.expr(f"hll_sketch_agg(xxhash64({column}), {SKETCH_BITS})")
