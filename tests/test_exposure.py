"""Tests for DNS exposure checks: dangling dependencies, SPF policies and broken DNSSEC."""

from apexwatch import schemas
from apexwatch.operators import exposure
from apexwatch.queries.exposure import dangling_dependencies
from tests.odd_feeds import make_measurement
from tests.support import (
    make_string_df,
    make_df,
    history,
    may,
    record,
    tuples,
    write_tables,
)


def test_target_is_claimable_only_if_current_absent_from_zone_and_not_resolving(
    suffixes,
):
    targets = [
        "ns.live.xa",
        "NS.Lapsed.xa",
        "ns.held.xa",
        "ns.own.xa",
        "ns.unlisted.xb",
        "xa",
    ]
    rows = [record("own.xa", "NS", target, day) for target in targets for day in (3, 9)]
    records_df = history([*rows, record("own.xa", "MX", "mx.former.xa", 8)])
    zone_names_df = make_df("tld STRING, fqdn STRING", [("xa", "live.xa")])
    assert tuples(
        exposure.find_dangling_dependencies(
            records_df, zone_names_df, make_string_df("apex", ["held.xa"]), suffixes
        )
    ) == [
        (
            "own.xa",
            "MX",
            "mx.former.xa",
            "former.xa",
            may(8),
            may(8),
            False,
            False,
            False,
        ),
        ("own.xa", "NS", "ns.held.xa", "held.xa", may(3), may(9), True, True, False),
        (
            "own.xa",
            "NS",
            "ns.lapsed.xa",
            "lapsed.xa",
            may(3),
            may(9),
            True,
            False,
            True,
        ),
    ]


def test_zone_membership_includes_relative_names_and_provider_zone_files(
    spark, tmp_path
):
    tables = {
        "zone_lines": [
            (1, 1, "xa", may(29), "own.xa. 60 IN NS ns.xb."),
            (1, 2, "xa", may(29), "short NS ns.xb."),
        ],
        "provider_zone_lines": [(1, 1, "xa", may(29), "provider.xa. 60 IN NS ns.xb.")],
        "dns_measurements": [
            make_measurement("own.xa.", "NS", f"ns.{name}.xa.")
            for name in ("short", "provider", "gone")
        ],
    }
    assert tuples(
        dangling_dependencies(spark, write_tables(tmp_path, tables)), "target"
    ) == [("ns.gone.xa",)]


def test_mail_policy_uses_latest_query_date():
    rows = [
        record(apex, "TXT", "v=spf1 -all", 28) for apex in ("kept.xa", "dropped.xa")
    ]
    rows += [
        record(apex, "A", "10.0.0.1")
        for apex in ("kept.xa", "dropped.xa", "unasked.xa")
    ]
    unanswered_queries = [
        make_measurement("Dropped.xa.", None, None, query_type=query_type)
        for query_type in ("TXT", "MX")
    ]
    records_df = history([*rows, record("kept.xa", "MX", "mx.xb", 20)])
    assert tuples(
        exposure.mail_policies(
            records_df, make_df(schemas.DNS_MEASUREMENTS, unanswered_queries)
        )
    ) == [
        ("dropped.xa", may(29), False, "none", True),
        ("kept.xa", may(28), True, "fail", False),
        ("unasked.xa", None, None, "unknown", None),
    ]


def test_spf_policies():
    cases = {
        ('"v=spf1 mx -all"',): ("fail", False),
        ('"v=spf1 include:mail.xb ~a" "ll"', "unrelated text"): ("softfail", False),
        ("V=SPF1 all -all",): ("pass", True),
        ("v=spf1 include:all.xb",): ("neutral", True),
        ("v=spf1 redirect=mail.xb",): ("redirect", False),
        ("v=spf1 -all", "v=spf1 ~all"): ("conflicting", True),
        ("v=spf10 -all",): ("none", True),
    }
    rows = [
        record(f"d{i}.xa", "TXT", text)
        for i, texts in enumerate(cases)
        for text in texts * 2
    ]
    rows += [
        record("d6.xa", "TXT", "v=spf1 -all", 28),
        record("d6.xa", "TXT", "v=spf1 -all", query_name="w.d6.xa"),
    ]
    policies_df = exposure.mail_policies(
        history(rows), make_df(schemas.DNS_MEASUREMENTS, [])
    )
    actual = tuples(policies_df, "apex", "spf_policy", "spoofable")
    assert [row[1:] for row in actual] == list(cases.values())


def test_dnssec_failure_is_not_current_after_chain_is_repaired():
    types_by_day = {1: ["DS", "DNSKEY"], 2: ["DS"], 3: ["DS"], 4: ["DS", "DNSKEY"]}
    rows = [
        record("a.xa", record_type, "13", day)
        for day, types in types_by_day.items()
        for record_type in types
    ]
    result_df = exposure.find_broken_dnssec(
        history([*rows, record("b.xa", "DNSKEY", "13"), record("c.xa", "NS", "ns.xb")])
    )
    assert tuples(result_df) == [
        ("a.xa", "missing_key", may(2), may(3), 2, False),
        ("b.xa", "unanchored", may(29), may(29), 1, True),
    ]
