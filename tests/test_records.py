"""Tests for measurement normalization and the derived profiles, latest state and timelines."""

from itertools import permutations

from apexwatch import schemas
from apexwatch.operators import profiles, publications, records, timelines
from tests.odd_feeds import make_measurement
from tests.support import (
    collect_dicts,
    make_df,
    history,
    may,
    get_physical_plan,
    record,
    tuples,
)


def normalized(suffixes, *measurements):
    return records.normalize_measurements(
        make_df(schemas.DNS_MEASUREMENTS, measurements), suffixes
    )


def test_normalization_selects_response_by_type_and_strips_trailing_dots_only_from_names(
    suffixes,
):
    result_df = normalized(
        suffixes,
        make_measurement("www.Shop.xa..", "CNAME", "Edge.xb.", ip4_address="10.0.0.1"),
        make_measurement("shop.xa.", "TXT", "ends with a dot."),
        make_measurement("shop.xa.", "DS", None),
        make_measurement("co.qm.", "DNSKEY", 13),
    )
    assert tuples(result_df, "apex", "query_name", "query_type", "response") == [
        ("", "co.qm", "DNSKEY", "13"),
        ("Shop.xa", "www.Shop.xa", "CNAME", "Edge.xb"),
        ("shop.xa", "shop.xa", "DS", "0"),
        ("shop.xa", "shop.xa", "TXT", "ends with a dot."),
    ]


def test_normalization_drops_empty_and_unsupported_answers_but_keeps_duplicates(
    suffixes,
):
    invalid_answers = [
        ("MX", "."),
        ("A", None),
        ("TXT", ""),
        ("RRSIG", "x"),
        (None, "x"),
    ]
    valid_rows = [
        make_measurement(
            "shop.xa.", "A", "10.0.0.1", response_ttl=None, as_number="64500_64501"
        )
    ] * 2
    result_df = normalized(
        suffixes,
        *valid_rows,
        *(make_measurement("shop.xa.", *answer) for answer in invalid_answers)
    )
    assert (
        tuples(result_df, "response", "ttl", "asn", "country")
        == [("10.0.0.1", 0, 0, "")] * 2
    )


def test_profile_has_sorted_distinct_values_and_counts_duplicates():
    answers = [
        ("A", "10.0.0.2"),
        ("A", "10.0.0.10"),
        ("A", "10.0.0.2"),
        ("NS", "ns2.a.xa"),
        ("NS", "ns1.host.co.qm"),
    ]
    rows = [
        record("shop.xa", *answer)
        for answer in [*answers, ("DNSKEY", "13"), ("TXT", "ignored")]
    ]
    [profile] = collect_dicts(
        profiles.build_daily_profiles(
            history([*rows, record("textonly.xa", "TXT", "no profile")])
        )
    )
    assert profile == {
        "observed_date": may(29),
        "basis": "zonefile",
        "apex": "shop.xa",
        "a_records": ["10.0.0.10", "10.0.0.2"],
        "aaaa_records": [],
        "nameservers": ["ns1.host.co.qm", "ns2.a.xa"],
        "mx_records": [],
        "ns_apex": "co.qm",
        "has_dnssec": True,
        "record_count": 6,
    }


def test_limit_of_zero_or_none_keeps_all_profiles():
    profiles_df = profiles.build_daily_profiles(
        history(record(apex, "A", "10.0.0.1") for apex in ("b.xa", "", "a.xa"))
    )
    assert tuples(profiles.limit_profiles(profiles_df, 2), "apex") == [("",), ("a.xa",)]
    assert (
        profiles.limit_profiles(profiles_df, 0).count()
        == profiles.limit_profiles(profiles_df, None).count()
        == 3
    )


def test_latest_state_is_independent_of_load_order():
    batches = [
        records.to_latest_state_rows(
            history([record("a.xa", "A", "10.0.0.1", day, ttl=100 - day)])
        )
        for day in (27, 28, 29)
    ]
    for state_df, *remaining_batches in permutations(batches):
        for batch_df in remaining_batches:
            state_df = records.latest_state(state_df.unionByName(batch_df))
        assert tuples(state_df, "ttl", "last_seen") == [(71, may(29))]


def test_latest_state_takes_all_fields_from_one_row_without_pre_shuffle_sort():
    observations = [
        (27, 900, "xz"),
        (28, 60, "xa"),
        (29, 60, "xa"),
        (29, 60, "xb"),
        (29, 30, "xc"),
        (29, None, "xd"),
    ]
    history_df = history(
        record("a.xa", "A", "10.0.0.1", day, ttl=ttl, source=source)
        for day, ttl, source in observations * 2
    )
    state_df = records.latest_state(records.to_latest_state_rows(history_df))
    plan_tree = get_physical_plan(state_df).partition("\n\n")[0]
    assert "Exchange" in plan_tree and "Sort" not in plan_tree.partition("Exchange")[2]
    assert tuples(state_df) == [("a.xa", "A", "10.0.0.1", 60, "xb", may(29))]


def test_timeline_run_ends_only_when_record_is_absent_on_measured_day():
    rows = [record("a.xa", "A", "10.0.0.1", day) for day in (1, 5, 5, 9)] + [
        record("a.xa", "TXT", "only", 7)
    ]
    result_df = timelines.build_record_timeline(history(rows)).filter(
        "query_type = 'A'"
    )
    assert tuples(
        result_df, "run_start", "run_end", "run_days", "first_seen", "is_current"
    ) == [
        (may(1), may(5), 2, may(1), False),
        (may(9), may(9), 1, may(1), True),
    ]


def test_full_move_requires_all_hosts_to_change():
    hosts_by_day = {1: "ab", 2: "AB", 4: "bc", 5: "a", 6: "ad"}
    rows = [
        record("a.xa", "NS", host, day)
        for day, hosts in hosts_by_day.items()
        for host in hosts
    ]
    result_df = timelines.detect_infrastructure_changes(history(rows))
    assert tuples(
        result_df, "observed_date", "previous_date", "added", "removed", "full_move"
    ) == [
        (may(4), may(2), ["c"], ["a"], False),
        (may(5), may(4), ["a"], ["b", "c"], True),
        (may(6), may(5), ["d"], [], False),
    ]


def make_feed_counts_df(counts_by_day: dict[int, int]):
    rows = [
        ("zonefile", "xa", may(day), row_count)
        for day, row_count in counts_by_day.items()
    ]
    return make_df("feed STRING, source STRING, data_date DATE, row_count BIGINT", rows)


def test_as_of_lookup_uses_publications_up_to_six_days_old():
    result_df = publications.get_latest_publications_as_of(
        make_feed_counts_df({21: 1, 30: 1}), may(26), may(30)
    )
    assert tuples(result_df, "target_date", "age_days") == [
        (may(26), 5),
        (may(27), 6),
        (may(30), 0),
    ]


def test_single_outlier_does_not_shift_volume_baseline():
    result_df = publications.check_volumes(
        make_feed_counts_df({1: 100, 2: 110, 3: 10, 4: 105, 5: 300})
    )
    volumes = [volume for _, volume in tuples(result_df, "data_date", "volume")]
    assert volumes == ["first", "normal", "drop", "normal", "surge"]
