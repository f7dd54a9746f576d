"""Track set membership over time: contiguous runs (gaps and islands), additions and removals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.operators.common import evaluate_once
from apexwatch.operators.joins import salted_join
from apexwatch.operators.records import LINK_TYPES, filter_domain_records
from apexwatch.scratch import materialize


def compute_presence_runs(
    df: DataFrame, group_cols: Sequence[str], member_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Return one row per maximal run of a group's consecutive observed days on which a member was present.

    Days on which the group was not observed do not break a run. Each row has ``run_start``, ``run_end`` and
    ``run_days``, the member's ``first_seen`` and ``last_seen`` across all runs, and the group's adjacent
    observed days ``day_before`` and ``day_after``, which are null at the boundaries of its calendar.

    Only dates are collected into arrays, never members, so groups can be arbitrarily large.
    """
    member_days = materialize(
        df.groupBy(*group_cols, *member_cols).agg(
            F.expr(f"sort_array(collect_set({date_col})) AS days")
        )
    )
    calendars = (
        member_days.selectExpr(*group_cols, "explode(days) AS day")
        .groupBy(*group_cols)
        .agg(F.expr("sort_array(collect_set(day)) AS calendar"))
    )
    runs = _compute_run_bounds(salted_join(member_days, calendars, group_cols))
    return runs.selectExpr(
        *group_cols,
        *member_cols,
        "calendar[first_place - 1] AS run_start",
        "calendar[last_place - 1] AS run_end",
        "bigint(last_place - first_place + 1) AS run_days",
        "days[0] AS first_seen",
        "element_at(days, -1) AS last_seen",
        "get(calendar, first_place - 2) AS day_before",
        "get(calendar, last_place) AS day_after",
    )


def _compute_run_bounds(members: DataFrame) -> DataFrame:
    """Return one row per run in ``days``, with 1-based ``calendar`` positions ``first_place`` and ``last_place``."""
    with_bounds = members.selectExpr(
        "*",
        "int(array_position(calendar, days[0])) AS first_place",
        "int(array_position(calendar, element_at(days, -1))) AS last_place",
    )
    # Fast path: most members have no gaps, so the per-day position lookups can be skipped.
    is_contiguous = "last_place - first_place + 1 = size(days)"
    positions = "transform(days, day -> int(array_position(calendar, day)))"
    with_positions = evaluate_once(
        with_bounds, "places", F.expr(f"if({is_contiguous}, NULL, {positions})")
    )
    starts = (
        "filter(places, (place, i) -> get(places, i - 1) IS DISTINCT FROM place - 1)"
    )
    ends = "filter(places, (place, i) -> get(places, i + 1) IS DISTINCT FROM place + 1)"
    runs = f"arrays_zip(coalesce({starts}, array(first_place)), coalesce({ends}, array(last_place)))"
    return with_positions.selectExpr(
        *members.columns, f"inline({runs}) AS (first_place, last_place)"
    )


def build_record_timeline(records: DataFrame) -> DataFrame:
    """Return the contiguous periods of each domain's records, flagging those that include its latest measurement."""
    runs = compute_presence_runs(
        filter_domain_records(records),
        ["apex"],
        ["query_type", "response"],
        "observed_date",
    )
    return runs.withColumn("is_current", F.isnull("day_after")).drop(
        "day_before", "day_after"
    )


def detect_infrastructure_changes(
    records: DataFrame, record_types: Sequence[str] = LINK_TYPES
) -> DataFrame:
    """Find the days on which a domain's response set for a record type differs from the previous measurement.

    ``full_move`` is true when none of the previous responses remain. Comparison is case-insensitive.
    """
    hosts = filter_domain_records(records, record_types).selectExpr(
        "lower(apex) AS apex",
        "query_type",
        "lower(response) AS response",
        "observed_date",
    )
    runs = compute_presence_runs(
        hosts, ["apex", "query_type"], ["response"], "observed_date"
    )
    boundaries = runs.selectExpr(
        "apex",
        "query_type",
        "response",
        "stack(2, 1, run_start, day_before, -1, day_after, run_end) AS (step, observed_date, previous_date)",
    ).filter("observed_date IS NOT NULL")
    daily_deltas = boundaries.groupBy(
        "apex", "query_type", "observed_date", "previous_date"
    ).agg(
        F.expr(
            "sort_array(collect_list(response) FILTER (WHERE step = 1 AND previous_date IS NOT NULL)) AS added"
        ),
        F.expr(
            "sort_array(collect_list(response) FILTER (WHERE step = -1)) AS removed"
        ),
        F.expr("sum(step) AS growth"),
    )
    # The running sum of growth is the day's set size. If it equals the number added, the set was fully replaced.
    set_size = "sum(growth) OVER (PARTITION BY apex, query_type ORDER BY observed_date)"
    changes = daily_deltas.withColumn("full_move", F.expr(f"size(added) = {set_size}"))
    return changes.filter("previous_date IS NOT NULL").drop("growth")
