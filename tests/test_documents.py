"""Tests for domain document features, updates, snapshots, scoring and search."""

import pytest

from apexwatch import schemas
from apexwatch.operators import documents, profiles, scoring, search
from apexwatch.operators.snapshots import (
    SnapshotFeeds,
    find_returned_domains,
    diff_snapshots,
)
from tests.support import (
    make_corpus_df,
    collect_dicts,
    make_df,
    history,
    may,
    record,
    tuples,
)

FEATURE_CASES = [
    # Inputs: tld, fqdn. Expected: sld, label, collapsed, length, hyphens, digits, letters, year, vowel and digit ratios.
    (
        "xa",
        "coinstrader24.xa",
        "coinstrader24",
        "coinstrader24",
        "coinstrader",
        13,
        0,
        2,
        11,
        False,
        0.3077,
        0.1538,
    ),
    (
        "xa",
        "2024-Bank-7.xa",
        "2024-Bank-7",
        "2024-bank-7",
        "-bank-",
        11,
        2,
        5,
        4,
        True,
        0.0909,
        0.4545,
    ),
    ("xa", "12345.xa", "12345", "12345", "12345", 5, 0, 5, 0, False, 0.0, 1.0),
    ("qm", "shop.co.qm", "shop.co", "shop", "shop", 4, 0, 0, 4, False, 0.25, 0.0),
    (
        "xa",
        "müller.xb",
        "müller.xb",
        "müller",
        "müller",
        6,
        0,
        0,
        6,
        False,
        0.1667,
        0.0,
    ),
    ("xa", ".xa", "", "", "", 0, 0, 0, 0, False, 0.0, 0.0),
]


def test_lexical_features():
    names_df = make_df("tld STRING, fqdn STRING", [case[:2] for case in FEATURE_CASES])
    assert tuples(
        documents.with_name_features(names_df).drop("fqdn_reversed")
    ) == sorted(FEATURE_CASES)


def test_ratio_rounding_matches_python_for_all_dns_label_lengths():
    labels = [
        "a" * vowels + "b" * (length - vowels)
        for length in range(1, 64)
        for vowels in range(length + 1)
    ]
    names_df = make_df("tld STRING, fqdn STRING", [("xa", label) for label in labels])
    for name, ratio in tuples(
        documents.with_name_features(names_df), "fqdn", "vowel_ratio"
    ):
        assert ratio == round(name.count("a") / len(name), 4)


def test_new_document_defaults_to_empty_arrays_instead_of_nulls():
    [document] = collect_dicts(make_corpus_df({"fqdn": "www.Shop.xa"}))
    array_columns = (
        "a_records",
        "aaaa_records",
        "nameservers",
        "mx_records",
        "signals",
        "categories",
        "brand_matches",
    )
    assert all(document[column] == [] for column in array_columns)
    assert (document["fqdn_reversed"], document["risk_band"], document["is_new"]) == (
        "xa.Shop.www",
        "clean",
        False,
    )


def test_update_overwrites_with_empty_values_and_does_not_insert():
    corpus_df = make_corpus_df(
        {"fqdn": "a.xa", "nameservers": ["old"]},
        {"fqdn": "A.xa", "nameservers": ["old"]},
        {"fqdn": "a.xa", "nameservers": ["old"], "tld": "xb"},
    )
    profiles_df = profiles.aggregate_profiles(
        history(record(apex, "A", "10.0.0.1") for apex in ("a.xa", "unlisted.xa")),
        ["apex"],
    )
    updated_df = documents.enrich_from_profiles(
        corpus_df, profiles_df, may(30), "zonefile"
    )
    assert tuples(
        updated_df,
        "tld",
        "fqdn",
        "a_records",
        "nameservers",
        "snapshot_date",
        "index_date",
    ) == [
        ("xa", "A.xa", [], ["old"], may(29), may(29)),
        ("xa", "a.xa", ["10.0.0.1"], [], may(30), may(29)),
        ("xb", "a.xa", [], ["old"], may(29), may(29)),
    ]
    assert tuples(documents.enrichment_coverage(profiles_df, corpus_df)) == [
        ("xa", 2, 1, 1)
    ]


def make_snapshot_feeds(
    suffixes,
    names_by_day: dict[int, list[str]],
    delegations_by_day: dict[int, dict[str, str]],
) -> SnapshotFeeds:
    list_rows = [
        ("xa", may(day), name.encode())
        for day, names in names_by_day.items()
        for name in names
    ]
    zone_rows = [
        (day, line_number, "xa", may(day), f"{name}. 60 IN NS {host}.")
        for day, delegations in delegations_by_day.items()
        for line_number, (name, host) in enumerate(delegations.items())
    ]
    return SnapshotFeeds(
        make_df(schemas.APEX_LIST_LINES, list_rows),
        make_df(schemas.ZONE_LINES_SCHEMA, zone_rows),
        suffixes,
    )


def test_zone_overrides_same_day_list_and_is_diffed_against_older_list(suffixes):
    blank_days = {day: [" "] for day in range(10, 20)}
    names_by_day = {
        1: ["kept.xa"],
        **blank_days,
        29: ["overruled.xa"],
        30: ["future.xa"],
    }
    feeds = make_snapshot_feeds(
        suffixes, names_by_day, {29: {"kept.xa": "ns.xb", "fresh.xa": "ns.xb"}}
    )
    assert tuples(feeds.current_corpus(may(29)), "fqdn", "feed", "is_new") == [
        ("fresh.xa", "zone", True),
        ("kept.xa", "zone", False),
    ]
    assert tuples(feeds.current_names(may(28)), "fqdn", "index_date") == [
        ("kept.xa", may(1))
    ]
    assert feeds.current_corpus(may(0)).isEmpty()


def test_detects_domain_removed_and_added_again(suffixes):
    unchanged = {"stays.xa": "ns.one.xb"}
    delegations_by_day = {
        1: {**unchanged, "a.xa": "ns.one.xb"},
        3: unchanged,
        4: unchanged,
        9: {**unchanged, "a.xa": "ns.two.xb"},
    }
    feeds = make_snapshot_feeds(suffixes, {}, delegations_by_day)
    assert tuples(diff_snapshots(feeds.names())) == [
        ("xa", may(3), "a.xa", "removed", may(1)),
        ("xa", may(9), "a.xa", "added", may(4)),
    ]
    assert tuples(find_returned_domains(feeds.documents())) == [
        ("xa", "a.xa", may(3), may(9), 6, "one.xb", "two.xb", True)
    ]


def test_custom_policy_sets_signals_scores_and_bands():
    policy = scoring.Policy.from_dict(
        {
            "rules": [
                {
                    "signal": "short",
                    "weight": 2.5,
                    "category": "shape",
                    "condition": "label_len < 3",
                },
                {
                    "signal": "numbered",
                    "weight": 5,
                    "category": "shape",
                    "condition": "digit_count > 0",
                },
                {
                    "signal": "obscure",
                    "weight": 9,
                    "category": "reach",
                    "condition": "best_rank > 1000",
                },
            ],
            "bands": [{"name": "watch", "below": 7.5}, {"name": "block"}],
        }
    )
    scored_df = scoring.score(
        make_corpus_df({"fqdn": "a1.xa"}, {"fqdn": "ab.xa"}, {"fqdn": "abc.xa"}), policy
    )
    assert tuples(
        scored_df, "fqdn", "signals", "categories", "risk_score", "risk_band"
    ) == [
        ("a1.xa", [("numbered", 5.0), ("short", 2.5)], ["shape"], 7.5, "block"),
        ("ab.xa", [("short", 2.5)], ["shape"], 2.5, "watch"),
        ("abc.xa", [], [], 0.0, "clean"),
    ]


def test_policy_rejects_duplicate_signal_names():
    rule = scoring.Rule("new", 1, "age", "is_new")
    with pytest.raises(ValueError, match="name of its own"):
        scoring.Policy([rule, rule], [scoring.Band("any")])


def test_filters_match_exact_array_elements_and_count_hits_beyond_page_size():
    corpus_df = make_corpus_df(
        *(
            {
                "fqdn": f"{name}.xa",
                "nameservers": ["ns.xb", "other.xb"],
                "ns_apex": "ns.xb",
            }
            for name in "cab"
        ),
        {"fqdn": "partial.xa", "nameservers": ["dns.xb"]},
    )
    filters = {
        "hosted": search.Filter(terms={"nameservers": "ns.xb"}, exists=["ns_apex"]),
        "resolving": search.Filter(exists=["a_records"]),
    }
    result_df = search.filter_documents(corpus_df, filters, [], size=2)
    assert tuples(result_df) == [
        ("hosted", 1, 3, "xa", "a.xa"),
        ("hosted", 2, 3, "xa", "b.xa"),
    ]


def test_fuzzy_search_ranks_by_edit_distance_and_includes_substring_matches():
    corpus_df = make_corpus_df(
        *(
            {"fqdn": f"{label}.xa"}
            for label in ("LOGIN", "lögin", "lgoin", "my-login-page", "lemon")
        )
    )
    assert tuples(
        search.fuzzy_search(corpus_df, ["Login"]), "position", "fqdn", "distance"
    ) == [
        (1, "LOGIN.xa", 0),
        (2, "lögin.xa", 1),
        (3, "lgoin.xa", 2),
        (4, "my-login-page.xa", 8),
    ]
