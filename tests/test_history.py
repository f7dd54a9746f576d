"""Tests for merging DNS history loads into the current-state table."""

from apexwatch.plans.refresh import refresh_corpus
from tests.support import may, get_physical_plan


def test_refresh_merges_multi_day_load_before_sorting_and_shuffles_single_day_load_once(
    platform, odd_dir, monkeypatch
):
    state_table = platform.lake.dns_current.partials
    plans = []
    original_append = state_table.append

    def capture_plan_and_append(df, load):
        plans.append(get_physical_plan(df).partition("\n\n")[0])
        return original_append(df, load)

    monkeypatch.setattr(state_table, "append", capture_plan_and_append)
    for day in (28, 29):
        refresh_corpus(platform, may(day), tables=odd_dir)
    multi_day_plan, single_day_plan = plans
    assert (
        "Exchange" in multi_day_plan
        and "Sort" not in multi_day_plan.partition("Exchange")[2]
    )
    assert single_day_plan.count("Exchange") == 1
