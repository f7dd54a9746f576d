"""Reconcile stored DNS tables against their source feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.operators.common import union_all
from apexwatch.operators.records import RECORD_KEY

LOAD_KEY = ("basis", "source", "observed_date")

_METRIC_COLUMNS = (
    "feed_rows",
    "history_rows",
    "reverse_rows",
    "a_records",
    "distinct_asns",
    "stale_keys",
)

# Shuffle data compresses best when the highest-cardinality columns come last.
_KEY_WITH_APEX_LAST = ("query_type", "response", "apex")


def check_loads(
    feed: DataFrame, history: DataFrame, reverse_copy: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return row counts and a ``passed`` flag for each load in ``feed``, ``history`` or ``reverse_copy``.

    A load passes if the three counts match and none of its records are missing or stale in ``latest``. Duplicated,
    truncated and incomplete loads therefore fail, as do loads with no feed data.
    """
    state = latest.selectExpr(
        "last_seen", *(f"{name} AS held_{name}" for name in _KEY_WITH_APEX_LAST)
    )
    is_fresh = F.expr(
        " AND ".join(
            [
                *(f"{name} = held_{name}" for name in RECORD_KEY),
                "last_seen >= observed_date",
            ]
        )
    )
    # The history is shuffled once and is the streamed side of the hash join. Only its stale rows are held in memory.
    stale = history.select(*LOAD_KEY, *_KEY_WITH_APEX_LAST).join(
        state.hint("shuffle_hash"), is_fresh, "left_anti"
    )
    metrics = [
        feed.groupBy(*LOAD_KEY).agg(F.expr("count(*) AS feed_rows")),
        reverse_copy.groupBy(*LOAD_KEY).agg(F.expr("count(*) AS reverse_rows")),
        stale.groupBy(*LOAD_KEY).agg(
            F.count_distinct(F.struct(*RECORD_KEY)).alias("stale_keys")
        ),
        history.groupBy(*LOAD_KEY).agg(
            F.expr("count(*) AS history_rows"),
            F.expr("count_if(query_type = 'A') AS a_records"),
            F.expr("count(DISTINCT nullif(asn, 0)) AS distinct_asns"),
        ),
    ]
    padded = [
        df.withColumns(
            {name: F.lit(0) for name in _METRIC_COLUMNS if name not in df.columns}
        )
        for df in metrics
    ]
    totals = (
        union_all(padded)
        .groupBy(*LOAD_KEY)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )
    is_reconciled = F.expr(
        "feed_rows = history_rows AND history_rows = reverse_rows AND stale_keys = 0"
    )
    return totals.withColumn("passed", is_reconciled)
