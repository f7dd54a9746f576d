"""End-to-end job tests, from landing files to stored tables. All files, including corrupt ones, are synthetic."""

import json
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from apexwatch import schemas
from apexwatch.operators.scoring import Band, Policy, Rule
from apexwatch.plans import (
    address_blocks,
    corpus_builds,
    corpus_upkeep,
    daily,
    own_lookups,
    training,
)
from apexwatch.plans.context import JobError
from apexwatch.sources import replay
from tests.odd_feeds import whois
from tests.support import at, make_corpus_df, make_df, history, land_text, may, tuples


def land_dns(platform, *measurements) -> None:
    replay.land_measurements(
        make_df(schemas.DNS_MEASUREMENTS, measurements), platform.landing
    )


def land_zone(platform, tld: str, day: int, labels: str) -> Path:
    lines = [f"{label}.{tld}. 60 IN NS ns.host.xb." for label in labels]
    return land_text(
        platform.landing.zones, tld, day, [*lines, "; comment", "cut 60"], "zone.gz"
    )


def test_list_job_requires_input_and_overwrites_only_loaded_tlds(platform):
    lake = platform.lake
    build = corpus_builds.build_list_corpus
    with pytest.raises(JobError, match="no TLD"):
        build(platform, may(29))

    for tld, names in {
        "xa": ["a.xa", " a.xa\r", ""],
        "xb": ["b.xb"],
        "xc": [" "],
    }.items():
        land_text(platform.landing.lists, tld, 25, names, "list.gz")
    assert build(platform, may(29), skip_publishing=True).output_rows == 2
    assert lake.corpus.snapshots() == {}

    build(platform, may(29), tlds=["xa", "xc"], force=True)
    assert tuples(lake.corpus.current(), "fqdn", "index_date") == [("a.xa", may(29))]
    assert tuples(lake.apex_lists.read(), "apex") == [("a.xa",), ("b.xb",)]


def test_list_lines_are_read_byte_for_byte(platform):
    lines = [
        "\ufefffirst.xa",
        '"a,b".xa\r',
        "#ü\\\0.xa",
        "\u2400\u2401.xa",
        "x" * 100_000,
    ]
    land_text(platform.landing.lists, "xa", 29, lines, "list.gz")
    lines_df = platform.landing.read_list_lines(platform.landing.lists.publications())
    assert tuples(lines_df, "line") == sorted((line.encode(),) for line in lines)


def test_corrupt_zone_fails_in_isolation_and_retry_skips_completed_zones(platform):
    lake = platform.lake
    build = corpus_builds.build_zone_corpus
    for tld in ("xa", "xc", "xd"):
        land_zone(platform, tld, 29, "a")
    land_zone(platform, "xb", 29, "a").write_bytes(b"not gzip")
    with pytest.raises(JobError, match="xb"):
        build(platform, may(29), exclude=["xd"])
    assert tuples(lake.corpus_statistics.read(), "tld", "domains") == [
        ("xa", 1),
        ("xc", 1),
    ]

    land_zone(platform, "xb", 29, "ab")
    attempt = build(platform, may(29), exclude=["xd"])
    assert (attempt.output_rows, attempt.details) == (
        4,
        {"built": ["xb"], "skipped": ["xa", "xc"]},
    )
    rejected_rows = tuples(
        lake.rejects["zones"].read(), "source", "position", "content"
    )
    assert rejected_rows == [
        ("xa", 3, "cut 60"),
        ("xb", 4, "cut 60"),
        ("xc", 3, "cut 60"),
    ]


def test_new_domains_are_detected_against_last_non_empty_zone_even_if_not_built(
    platform,
):
    corpus = platform.lake.corpus
    for day, labels in {20: "a", 21: "ab", 22: "abc", 23: "", 24: "abcd"}.items():
        land_zone(platform, "xa", day, labels)
    for day, new_domains in {20: [], 21: [("b.xa",)], 24: [("d.xa",)]}.items():
        corpus_builds.build_zone_corpus(platform, may(day), keep=2)
        assert tuples(corpus.current().filter("is_new"), "fqdn") == new_domains
    assert [snapshot.index_date for snapshot in corpus.snapshots()["xa"]] == [
        may(24),
        may(21),
    ]


def test_zone_job_parses_short_form_zones_when_enabled(platform):
    lines = [
        "$TTL 300",
        "old NS ns1",
        " NS ns2.host.xb.",
        "$ORIGIN co.qm.",
        "new 60 IN NS ns.host.xb.",
    ]
    land_text(platform.landing.zones, "qm", 28, lines[:3])
    land_text(platform.landing.zones, "qm", 29, lines)
    corpus_builds.build_zone_corpus(platform, may(29), short_form=True)
    assert tuples(
        platform.lake.corpus.current(), "fqdn", "nameservers", "ns_ttl", "is_new"
    ) == [
        ("new.co.qm", ["ns.host.xb"], 60, True),
        ("old.qm", ["ns1.qm", "ns2.host.xb"], 300, False),
    ]


def test_ranking_ingest_loads_days_independently_and_is_idempotent(platform):
    lake = platform.lake
    for day in (27, 28, 29):
        land_text(
            platform.landing.ranking, "", day, ["rank,domain", "1,a.xa", "1,a.xa"]
        )
    assert own_lookups.ingest_ranking(platform, may(28)).details == {
        "days": ["2026-05-28"],
        "rejected": 1,
    }
    assert own_lookups.ingest_ranking(platform, may(29), catch_up=True).details[
        "days"
    ] == ["2026-05-27", "2026-05-29"]
    own_lookups.ingest_ranking(platform, may(29), force=True)
    assert tuples(lake.ranking.read(), "observed_date") == [
        (may(27),),
        (may(28),),
        (may(29),),
    ]
    assert tuples(lake.rejects["ranking"].read(), "content") == [("rank,domain",)] * 3


def test_forward_targets_come_from_ranking_and_reverse_targets_from_forward_lookups(
    platform,
):
    lake, landing = platform.lake, platform.landing
    land_text(landing.ranking, "", 29, ["1,A.xa.", "2,b.xa", "3,c.xa", "4,d.xa"])
    answers = [
        (f"{label}.xa", "A", f"10.0.0.{octet}", 60, at(29))
        for octet, label in enumerate("abcd")
    ]
    ptr_answers = [
        (f"10.0.0.{octet}", name, 1, "QM", at(29))
        for octet, name in enumerate(["Host.xb.", None, "c.xb"])
    ]
    replay.land_answers(make_df(schemas.RESOLVER_ANSWERS_SCHEMA, answers), landing)
    replay.land_ptr_answers(make_df(schemas.PTR_ANSWERS_SCHEMA, ptr_answers), landing)

    job_names = [
        "ranking_daily_ingest",
        "forward_dns_daily_ingest",
        "reverse_dns_daily_ingest",
    ]
    reports = daily.run_jobs(
        platform, may(29), job_names, options={"targets": 3, "address_limit": 2}
    )
    assert [report.output_rows for report in reports] == [4, 3, 2]
    assert tuples(lake.name_targets.read(), "fqdn") == [("a.xa",), ("b.xa",), ("c.xa",)]
    assert tuples(lake.address_targets.read(), "ip") == [("10.0.0.0",), ("10.0.0.1",)]
    assert tuples(lake.reverse_dns.read(), "ptr") == [("host.xb",)]
    assert [
        report.output_rows for report in daily.run_jobs(platform, may(29), job_names)
    ] == [4, 4, 4]


def test_address_sweep_upserts_ptr_names_without_overwriting_with_nulls(platform):
    sweeps = [
        [
            ("10.0.0.1", "old.xa"),
            ("10.0.0.2", "stays.xa"),
            ("10.0.0.300", "invalid.xa"),
        ],
        [("10.0.0.1", "new.xa"), ("10.0.0.2", None)],
    ]
    for hour, sweep in enumerate(sweeps):
        answers_df = make_df(
            schemas.PTR_ANSWERS_SCHEMA,
            [(ip, name, 1, "QM", at(29, hour)) for ip, name in sweep],
        )
        replay.land_ptr_answers(answers_df, platform.landing)
        assert (
            own_lookups.ingest_address_sweep(platform, may(29), force=True).details[
                "rejected"
            ]
            == 1
        )
    assert tuples(platform.lake.reverse_dns.read(), "ptr") == [
        ("new.xa",),
        ("stays.xa",),
    ]


def test_invalid_registry_feed_is_reported_and_existing_blocks_are_preserved(platform):
    feed = platform.landing.delegations
    for octet, registry in enumerate(("east", "isles", "north")):
        land_text(
            feed,
            registry,
            28,
            [f"{registry}|QM|ipv4|10.0.{octet}.0|256|20200101|allocated|first"],
        )
    address_blocks.ingest_delegations(platform, may(28))

    land_text(feed, "east", 29, [], "cut.gz").write_bytes(b"not gzip")
    land_text(feed, "isles", 29, ["<html>Service unavailable</html>"])
    land_text(
        feed, "north", 29, ["north|QM|ipv4|10.0.2.0|256|20200101|allocated|second"]
    )
    details = address_blocks.ingest_delegations(platform, may(29)).details
    assert (details["loaded"], details["gave_nothing"], *details["errors"]) == (
        ["north"],
        ["east", "isles"],
        "east",
    )
    block_orgs = tuples(platform.lake.delegated_blocks.read(), "source", "org")
    assert block_orgs == [("east", "first"), ("isles", "first"), ("north", "second")]


def test_whois_ingest_reads_bzip2_and_is_idempotent(platform):
    land_text(
        platform.landing.whois,
        "north",
        29,
        [whois("10.0.1.0", "10.0.3.255"), '{"cut'],
        "whois.jsonl.bz2",
    )
    for _ in range(2):
        attempt = address_blocks.ingest_whois(platform, may(29), force=True)
        assert (attempt.output_rows, attempt.details["rejected"]) == (2, 1)
    assert tuples(platform.lake.rejects["whois"].read(), "source", "content") == [
        ("north", '{"cut')
    ]


def test_case_export_writes_json_lines_and_overwrites_previous_export(platform):
    fqdn = 'zorvelbank-"login",ü.xa'
    platform.lake.corpus.publish(
        make_corpus_df({"fqdn": fqdn}, {"fqdn": "harmless.xa"})
    )
    corpus_upkeep.score_domains(platform, may(29))
    export_dir = Path(
        urlsplit(
            corpus_upkeep.export_case_files(platform, may(29)).details["folder"]
        ).path
    )
    [file] = export_dir.rglob("*.json")
    case = json.loads(file.read_bytes())
    assert file.parent == export_dir / "risk_band=high"
    assert (case["fqdn"], case["brands"], case["a_records"]) == (
        fqdn,
        ["Velbank", "Zorvel"],
        [],
    )

    lenient_policy = Policy(
        [Rule("brand", 1, "impersonation", "size(brand_matches) > 0")], [Band("medium")]
    )
    corpus_upkeep.score_domains(platform, may(29), policy=lenient_policy)
    corpus_upkeep.export_case_files(platform, may(29))
    assert [file.parent for file in export_dir.rglob("*.json")] == [
        export_dir / "risk_band=medium"
    ]
    assert tuples(platform.spark.read.json(str(export_dir)), "fqdn", "risk_band") == [
        (fqdn, "medium")
    ]


def test_classification_fails_without_trained_model(platform):
    with pytest.raises(JobError, match="has not saved a model"):
        training.classify_domains(platform, may(29))


def test_failed_job_blocks_only_downstream_jobs(platform):
    land_text(platform.landing.ranking, "", 29, [], "ranking.gz").write_bytes(
        b"not gzip"
    )
    unfinished = {
        report.job: report.status
        for report in daily.run_jobs(platform, may(29))
        if report.status != "ok"
    }
    assert unfinished == {
        "cctld_corpus_weekly_build": "failed",
        "ranking_daily_ingest": "failed",
        "forward_dns_daily_ingest": "blocked",
        "reverse_dns_daily_ingest": "blocked",
    }
    assert platform.lake.ledger.unfinished_days("ranking_daily_ingest") == [may(29)]


def test_unknown_job_option_is_rejected(platform):
    with pytest.raises(ValueError, match="look_back"):
        daily.run_jobs(
            platform, may(29), ["ranking_daily_ingest"], options={"look_back": 3}
        )
