"""Report tests with hand-calculated expected results, covering boundary values at and near each threshold."""

from apexwatch import schemas
from apexwatch.operators import (
    corpus_reports,
    hosting,
    lookups,
    pivots,
    rankings,
    records,
    scoring,
    snapshots,
    zones,
)
from apexwatch.operators.load_checks import check_loads
from tests.support import make_corpus_df, make_df, history, may, record, tuples


def verdicts(**names_by_verdict: list[str | None]):
    rows = [
        {"fqdn": name, "verdict": verdict}
        for verdict, names in names_by_verdict.items()
        for name in names
    ]
    return make_df(schemas.DOMAIN_VERDICTS_SCHEMA, rows)


def reverse_dns(*rows: tuple[int, int, str]):
    ptr_rows = [
        {"ip4": (10 << 24) + host, "observed_date": may(day), "ptr": ptr}
        for host, day, ptr in rows
    ]
    return make_df(schemas.REVERSE_DNS_SCHEMA, ptr_rows)


def certified(*rows: tuple[str, str, int]):
    ct_rows = [
        {"apex": apex, "fqdn": fqdn, "observed_date": may(day)}
        for apex, fqdn, day in rows
    ]
    return make_df(schemas.CT_OBSERVATIONS_SCHEMA, ct_rows)


def test_fast_flux_requires_ten_low_ttl_addresses_in_three_asns_within_seven_days():
    def make_flux_rows(
        apex: str, day: int = 7, ttl: int = 300, asn: int = 3
    ) -> list[dict]:
        base_rows = [
            record(apex, "A", f"10.0.0.{n}", 1, ttl=30, asn=1 + n % 2) for n in range(9)
        ]
        return [
            *base_rows,
            *base_rows,
            record(apex, "A", "10.0.0.9", day, ttl=ttl, asn=asn),
        ]

    negative_cases = [
        make_flux_rows("late.xa", day=8),
        make_flux_rows("slow.xa", ttl=301),
        make_flux_rows("zero.xa", ttl=0),
    ]
    negative_cases += [
        make_flux_rows("unrouted.xa", asn=0),
        make_flux_rows("nine.xa")[10:],
    ]
    result_df = hosting.detect_fast_flux(
        history(sum(negative_cases, make_flux_rows("flux.xa")))
    )
    assert tuples(result_df) == [("flux.xa", may(7), 10, 3, 2, 30)]


def test_network_subtotals_count_distinct_domains():
    observations = [("a.xa", "10.0.0.1", "QM", 1)] * 2 + [
        ("a.xa", "10.0.0.2", "QM", 2),
        ("b.xa", "10.0.0.1", "", 0),
    ]
    rows = [
        record(apex, "A", ip, country=country, asn=asn)
        for apex, ip, country, asn in [*observations, ("", "x", "QN", 9)]
    ]
    assert tuples(hosting.count_by_network(history(rows))) == [
        ("all", "*", -1, 2, 2, 4),
        ("country", "", -1, 1, 1, 1),
        ("country", "QM", -1, 1, 2, 3),
        ("network", "", 0, 1, 1, 1),
        ("network", "QM", 1, 1, 1, 2),
        ("network", "QM", 2, 1, 1, 1),
    ]


def test_prefix_lift_is_abuse_rate_relative_to_all_distinct_domains():
    domains_by_prefix = {
        "p1": ["Bad.xa", "bad.xa", "b.xa"],
        "p2": ["b.xa", "c.xa", "d.xa"],
        "": ["e.xa"],
    }
    history_df = history(
        record(apex, "A", "x", ip_prefix=prefix)
        for prefix, names in domains_by_prefix.items()
        for apex in names
    )
    result_df = hosting.abuse_by_prefix(
        history_df,
        verdicts(abusive=["BAD.xa", "bad.xa", "e.xa", None], benign=["b.xa"]),
    )
    assert tuples(result_df) == [("p1", 2, 1, 0.5, 2.0), ("p2", 3, 0, 0.0, 0.0)]


def test_forward_confirmation_uses_only_latest_ptr_record():
    rows = [
        record("a.xa", "A", "10.0.0.1", 3, query_name="Host.a.xa"),
        record("b.xa", "A", "10.0.0.1", 9),
    ]
    rows += [
        record("c.xa", "A", "10.0.0.2"),
        record("c.xa", "A", "10.0.0.02"),
        record("d.xa", "A", "10.0.1.0"),
    ]
    block = {
        "prefix_start": 10 << 24,
        "prefix_end": (10 << 24) + 255,
        "prefix_len": 24,
        "country": "QM",
        "org": "O",
    }
    ptr_df = reverse_dns(
        (1, 1, "old.xa"), (1, 2, "host.a.xa"), (2, 1, "c.xa"), (2, 2, "new.xa")
    )
    block_dfs = make_df(schemas.ADDRESS_BLOCKS_SCHEMA, [block]), make_df(
        schemas.ADDRESS_BLOCKS_SCHEMA, []
    )
    assert tuples(hosting.describe_addresses(history(rows), ptr_df, *block_dfs)) == [
        ("10.0.0.1", 2, may(3), may(9), "QM", "O", "host.a.xa", True),
        ("10.0.0.2", 1, may(29), may(29), "QM", "O", "new.xa", False),
        ("10.0.1.0", 1, may(29), may(29), None, None, None, False),
    ]


def test_ranking_movers_require_best_rank_to_at_least_halve_or_double():
    ranks = {
        "rose": (10, 5),
        "nearly rose": (11, 6),
        "fell": (10, 20),
        "nearly fell": (10, 19),
        "": (1, 99),
    }
    ranks |= {"entered": (None, 3), "left": (4, None), "ROSE": (50, 50)}
    days = (may(1), may(9))
    rows = [
        (day, rank, apex, apex)
        for apex in ranks
        for day, rank in zip(days, ranks[apex], strict=True)
        if rank
    ]
    assert tuples(
        rankings.find_ranking_movers(make_df(schemas.RANKING_SCHEMA, rows))
    ) == [
        (may(9), apex, may(1), *reversed(ranks[apex]), apex)
        for apex in ("entered", "fell", "left", "rose")
    ]


def test_triage_measures_first_listing_period_of_new_domains():
    days = {"old.xa": (1, 3, 6, 8, 9), "Brief.xa": (3, 8), "quiet.xa": (9,)}
    rows = [("xa", name, may(day)) for name in days for day in days[name]]
    periods_df = snapshots.compute_listing_periods(
        make_df("tld STRING, fqdn STRING, index_date DATE", rows)
    )
    history_df = history(
        [record("brief.xa", "NS", "ns", 1), record("BRIEF.xa", "AAAA", "::1", 4)]
    )
    assert tuples(
        corpus_reports.triage_new_domains(
            periods_df, history_df, certified(("brief.xa", "brief.xa", 2))
        )
    ) == [
        ("xa", "Brief.xa", may(3), may(6), 3, 1, -1),
        ("xa", "quiet.xa", may(9), None, None, None, None),
    ]


def test_returned_domain_operator_changed_is_null_when_operator_is_unknown():
    operators = {
        "a.xa": ("one.xb", "two.xb"),
        "b.xa": ("one.xb", "one.xb"),
        "c.xa": ("one.xb", ""),
        "d.xa": ("", ""),
    }
    rows = [
        ("xa", name, may(1 + 2 * index), pair[index])
        for name, pair in operators.items()
        for index in (0, 1)
    ]
    listings_df = make_df(
        "tld STRING, fqdn STRING, index_date DATE, ns_apex STRING",
        [*rows, ("xa", "e.xa", may(2), "")],
    )
    actual = tuples(
        snapshots.find_returned_domains(listings_df), "fqdn", "operator_changed"
    )
    assert actual == [("a.xa", True), ("b.xa", False), ("c.xa", None), ("d.xa", None)]


def test_subdomain_inventory_counts_by_source():
    ct_df = certified(
        ("a.xa", "a.xa", 1),
        ("a.xa", "www.a.xa", 1),
        ("a.xa", "x.y.z.a.xa", 1),
        ("b.xa", "m.b.xa", 1),
    )
    dns_df = history(
        record("A.xa", "A", "x", query_name=name)
        for name in ("WWW.A.xa", "mail.A.xa", "A.xa")
    )
    result_df = corpus_reports.subdomain_inventory(
        ct_df, dns_df, make_corpus_df({"fqdn": "A.xa"})
    )
    assert tuples(result_df) == [
        ("a.xa", 3, 1, 1, 1, 3, True),
        ("b.xa", 1, 1, 0, 0, 1, False),
    ]


def test_delegation_mismatch_requires_two_different_non_empty_nameserver_sets():
    hosts = {
        "same.xa": ("ab", "BA"),
        "more.xa": ("a", "abb"),
        "moved.xa": ("ba", "c"),
        "unmeasured.xa": ("a", ""),
    }
    fields = {"record_type": "NS", "snapshot_date": may(29)}
    zone_rows = [
        {"owner": apex, "apex": apex, "response": host, **fields}
        for apex in hosts
        for host in hosts[apex][0]
    ]
    dns_rows = [record(apex, "NS", host) for apex in hosts for host in hosts[apex][1]]
    dns_rows += [
        record("same.xa", "NS", "z", 28),
        record("same.xa", "NS", "z", query_name="sub.same.xa"),
    ]
    assert tuples(
        zones.find_delegation_mismatches(
            make_df(schemas.ZONE_RECORDS_SCHEMA, zone_rows), history(dns_rows)
        )
    ) == [
        ("more.xa", may(29), [], ["b"], 1),
        ("moved.xa", may(29), ["a", "b"], ["c"], 0),
    ]


def test_feed_comparison_assigns_each_name_to_one_agreement_category():
    hosts = {
        "same.xa": ("ab", "BAA"),
        "part.xa": ("a", "ab"),
        "other.xa": ("a", "b"),
        "own.xa": ("a", ""),
    }
    hosts["feed.xa"] = ("", "a")
    lookup_rows = [
        (name, "NS", host, may(29)) for name in hosts for host in hosts[name][0]
    ]
    observations_df = make_df(
        "fqdn STRING, record_type STRING, value STRING, observed_date DATE", lookup_rows
    )
    feed_df = history(
        record(name.upper(), "NS", host) for name in hosts for host in hosts[name][1]
    )
    assert tuples(lookups.compare_with_feed(observations_df, feed_df)) == [
        (may(29), "NS", 4, 1, 1, 1, 1)
    ]


def test_neighbours_count_days_overlapping_with_any_flagged_domain_on_same_host():
    days = {
        "Bad.xa": (1, 2),
        "worse.xa": (2, 3),
        "near.xa": (1, 1, 3, 4),
        "later.xa": (4,),
    }
    rows = [record(apex, "NS", "ns", day) for apex in days for day in days[apex]] + [
        record("far.xa", "MX", "ns", 1)
    ]
    result_df = pivots.neighbours_of_flagged(
        history(rows), verdicts(abusive=["bad.xa", "worse.xa"], benign=["near.xa"])
    )
    assert tuples(result_df) == [
        ("NS", "ns", "later.xa", 2, 4, 0),
        ("NS", "ns", "near.xa", 2, 4, 2),
    ]


def test_as_of_join_uses_latest_ptr_on_or_before_observed_date():
    history_df = history(
        record("a.xa", "A", "10.0.0.1", day) for day in (4, 5, 5, 19, 20)
    )
    result_df = lookups.with_reverse_name_as_of(
        history_df, reverse_dns((1, 5, "first.xb"), (1, 20, "second.xb"), (2, 1, "no"))
    )
    assert tuples(result_df, "observed_date", "ptr", "age_days") == [
        (may(4), None, None),
        (may(5), "first.xb", 0),
        (may(19), "first.xb", 14),
        (may(20), "second.xb", 0),
    ]


def test_zone_summary_counts_latest_state_across_all_sources_under_zone():
    rows = [
        record("a.gov.qm", "A", "10.0.0.1", day, source="gov.qm", asn=7)
        for day in (28, 29)
    ]
    rows += [
        record("b.qm", "NS", "ns", source="qm"),
        record("aqm", "NS", "ns", source="qm"),
    ]
    rows += [record("c.qm", "A", "10.0.0.2", source="blend", basis="toplist", asn=8)]
    assert tuples(records.summarize_zone_loads(history(rows))) == [
        ("gov.qm", 2, 1, 2, 1),
        ("qm", 2, 3, 0, 0),
    ]


def test_load_check_fails_on_duplicated_missing_unreplicated_or_stale_rows():
    def make_load_df(*sources: str, day: int = 29):
        return history(
            record(f"{source}.xa", "A", "10.0.0.1", day, source=source, asn=1)
            for source in sources
        )

    feed_df = make_load_df("behind", "doubled", "fine", "lost", "uncopied")
    replica_df = make_load_df("behind", "doubled", "doubled", "fine")
    latest_df = records.to_latest_state_rows(
        make_load_df("doubled", "fine", "uncopied").union(
            make_load_df("behind", day=28)
        )
    )
    checks_df = check_loads(
        feed_df, replica_df.union(make_load_df("uncopied")), replica_df, latest_df
    )
    assert tuples(checks_df.drop("basis", "observed_date")) == [
        ("behind", 1, 1, 1, 1, 1, 1, False),
        ("doubled", 1, 2, 2, 2, 1, 0, False),
        ("fine", 1, 1, 1, 1, 1, 0, True),
        ("lost", 1, 0, 0, 0, 0, 0, False),
        ("uncopied", 1, 1, 0, 1, 1, 0, False),
    ]


def test_backtest_includes_higher_bands_and_excludes_unlabeled_domains_from_precision():
    rules = [
        scoring.Rule(letter, 1, "test", f"contains(label, '{letter}')")
        for letter in "abz"
    ]
    policy = scoring.Policy(rules, [scoring.Band("low", below=2), scoring.Band("high")])
    scored_df = scoring.score(
        make_corpus_df(*({"fqdn": f"{label}.xa"} for label in ("AB", "a", "aa", "c"))),
        policy,
    )
    verdicts_df = verdicts(
        abusive=["ab.xa", "c.xa", "unlisted.xa"],
        benign=["ab.xa", "A.xa"],
        unsure=["aa.xa"],
    )
    assert tuples(scoring.backtest(scored_df, verdicts_df, policy)) == [
        ("band", "high", 1, 1, 0, 1, 1.0, 0.5),
        ("band", "low", 3, 1, 1, 1, 0.5, 0.5),
        ("signal", "a", 3, 1, 1, 1, 0.5, 0.5),
        ("signal", "b", 1, 1, 0, 1, 1.0, 0.5),
        ("signal", "z", 0, 0, 0, 2, None, 0.0),
    ]
