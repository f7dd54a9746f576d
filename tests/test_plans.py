"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from apexwatch.operators import pivots
from apexwatch.queries.catalog import QUERIES
from apexwatch.queries.feeds import Feeds
from tests.support import (
    NO_BROADCAST_CONFIG,
    history,
    get_physical_plan,
    record,
    settings,
)


def test_normalization_uses_no_shuffle_or_python_udf(spark, odd_dir):
    assert not re.search(
        "Exchange|Python", get_physical_plan(Feeds(spark, odd_dir).records())
    )


def test_single_record_type_query_prunes_columns_and_pushes_down_filter(spark, odd_dir):
    plan = get_physical_plan(
        Feeds(spark, odd_dir).records(["A"]).select("apex", "response")
    )
    assert (
        "ReadSchema: struct<query_name:string,response_type:string,ip4_address:string>"
        in plan
    )
    assert "EqualTo(response_type,A)" in plan


def test_enrichment_pushes_down_date_filters(spark, odd_dir):
    pushed_filters = re.findall(
        "PushedFilters: .*", get_physical_plan(Feeds(spark, odd_dir).enriched_corpus)
    )
    assert pushed_filters
    assert all(
        re.search(r"EqualTo\((data|list|snapshot)_date,", filters)
        for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["ns_cohorts", "subdomain_inventory", "ranking_movers"]
)
def test_filters_do_not_recompute_apex(spark, odd_dir, name):
    conditions = re.findall(
        "Condition : .*", get_physical_plan(QUERIES[name](spark, odd_dir))
    )
    assert conditions
    assert not any("co.qm" in condition for condition in conditions)


def test_pivot_filter_is_pushed_down_to_history_scan(platform):
    history_df = platform.lake.history.by_response.replace(
        history([record("a.xa", "NS", "ns.xb")])
    )
    assert "EqualTo(response,ns.xb)" in get_physical_plan(
        pivots.domains_on_hosts(history_df, [("NS", "ns.xb")])
    )


@pytest.mark.parametrize(
    "name",
    ["ip_to_prefix", "prefix_overlaps", "ptr_asof_records", "related_domains"],
)
def test_range_and_similarity_joins_use_equi_joins_with_broadcast_disabled(
    spark, odd_dir, name
):
    with settings(NO_BROADCAST_CONFIG):
        plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(QUERIES["top_shared_hosts"](spark, odd_dir)),
    )
