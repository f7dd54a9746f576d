"""Tests for load validation and how much history data it shuffles."""

import re

from apexwatch import schemas
from apexwatch.operators.load_checks import check_loads
from apexwatch.storage.ranges import repartition_by_range
from tests.support import (
    NO_BROADCAST_CONFIG,
    make_df,
    history,
    may,
    get_physical_plan,
    record,
    settings,
    tuples,
)


def test_counts_distinct_stale_keys_without_deduplicating_history():
    answers = [
        "fresh",
        "newer",
        "older",
        "older",
        "undated",
        "lacking",
        "lacking",
        "Fresh",
        None,
        None,
    ]
    history_df = history(record("a.xa", "TXT", answer) for answer in answers)
    last_seen = {"fresh": may(29), "newer": may(30), "older": may(28), "undated": None}
    latest_df = make_df(
        schemas.DNS_CURRENT_SCHEMA,
        [("a.xa", "TXT", answer, 60, "xa", day) for answer, day in last_seen.items()],
    )
    with settings(NO_BROADCAST_CONFIG):
        checks_df = check_loads(history_df, history_df, history_df, latest_df)
        plan = get_physical_plan(checks_df)
        assert tuples(checks_df, "history_rows", "stale_keys", "passed") == [
            (10, 5, False)
        ]
    assert len(re.findall(r"hashpartitioning\(apex", plan)) == 1
    assert "Sort" not in plan


def test_range_repartition_preserves_query_names():
    names = [
        ("a.xa", "a.xa"),
        ("a.xa", "www.a.xa"),
        ("a.xa", "A.xa"),
        ("", None),
        ("", ""),
        (None, "xa"),
        (None, None),
    ]
    records_df = history(
        record(apex, "A", "10.0.0.1", query_name=name) for apex, name in names * 2
    )
    repartitioned_df = repartition_by_range(records_df, ["response", "apex"])
    assert repartitioned_df.dtypes == records_df.dtypes
    assert tuples(repartitioned_df) == tuples(records_df)
