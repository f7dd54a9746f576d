"""End-to-end CLI tests for a daily run: land the feeds, run every job, and query the results."""

import json
from pathlib import Path

import pytest

from apexwatch import cli, investigate
from apexwatch.environment import Platform
from apexwatch.operators.scoring import DEFAULT_POLICY
from apexwatch.plans import corpus_upkeep, daily
from apexwatch.queries.catalog import QUERIES
from apexwatch.storage.folder import Folder
from apexwatch.storage.lake import DataLake
from tests.support import crash, may, get_physical_plan, tuples


@pytest.fixture(scope="module")
def root(odd_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("platform"))
    assert cli.main(["land", odd_dir, "--root", root]) == 0
    assert (
        cli.main(
            [
                "run",
                "--all",
                "--catch-up",
                "--date",
                "2026-05-29",
                "--root",
                root,
                "--lookups",
                odd_dir,
            ]
        )
        == 0
    )
    return root


@pytest.fixture
def lake(spark, root) -> DataLake:
    return DataLake(Folder(spark, f"{root}/lake"))


@pytest.fixture
def stored(spark, root, odd_dir) -> Platform:
    return Platform(spark, f"{root}/lake", f"{root}/landing", odd_dir)


@pytest.fixture
def output_of(spark, root, odd_dir, tmp_path):
    def run_command(*args: str):
        assert (
            cli.main(
                [
                    *args,
                    "--root",
                    root,
                    "--lookups",
                    odd_dir,
                    "--output",
                    str(tmp_path / "result"),
                ]
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_status_reports_all_jobs_succeeded(root, capsys):
    cli.main(["status", "--root", root])
    attempts = map(json.loads, capsys.readouterr().out.splitlines())
    assert [(attempt["job"], attempt["status"]) for attempt in attempts] == [
        (job, "ok") for job in daily.SCHEDULE
    ]


def test_rerun_skips_completed_jobs_and_reports_same_results(stored):
    initial_attempts = [stored.lake.ledger.last(job, may(29)) for job in daily.SCHEDULE]
    reports = daily.run_jobs(
        stored, may(29), daily.SCHEDULE, options={"catch_up": True}
    )
    assert [report[2:] for report in reports] == [
        ("ok", attempt.output_rows, attempt.documents_updated)
        for attempt in initial_attempts
    ]
    assert [
        stored.lake.ledger.last(job, may(29)) for job in daily.SCHEDULE
    ] == initial_attempts


def test_finalize_documents_does_not_read_history_certificates_or_events(
    stored, monkeypatch
):
    lake = stored.lake
    for table in (
        lake.history.by_apex,
        lake.certificates.hot,
        lake.certificates.archive,
        lake.zone_events,
    ):
        monkeypatch.setattr(table, "read_pieces", crash)
    finalized_df = corpus_upkeep.finalize_documents(
        stored, lake.corpus.current(), DEFAULT_POLICY
    )
    assert tuples(finalized_df) == tuples(lake.corpus.current())


def test_document_includes_enrichment_from_all_jobs(output_of):
    document_df = output_of("lookup", "domain", "zorvelbank-login.xa")
    fields = (
        "a_records",
        "ct_names",
        "ct_first_seen",
        "dns_last_seen",
        "brand_matches",
        "risk_band",
    )
    assert tuples(document_df, *fields) == [
        (["10.20.0.10"], 2, may(27), may(29), ["Velbank", "Zorvel"], "high")
    ]


def test_saved_model_also_scores_unreported_domains(lake):
    scores = dict(tuples(lake.abuse_scores.read()))
    assert scores.keys() == {
        name.lower() for [name] in tuples(lake.corpus.current(), "fqdn")
    }
    assert scores["verify-zorvelbank-123.example"] > scores["shop.xa"]


def test_pivot(output_of):
    result_df = output_of("pivot", "A", "10.20.0.10")
    assert tuples(result_df, "apex", "records") == [
        ("Shop.XA", 1),
        ("shop.xa", 2),
        ("zorvelbank-login.xa", 1),
    ]


def test_cohort_by_nameserver_set(output_of):
    members = [
        name for [name] in tuples(output_of("lookup", "cohort", "series0.xa"), "fqdn")
    ]
    assert members == [
        "first.test",
        "series1.xa",
        "series2.xa",
        "series3.xa",
        "series4.xa",
    ]


def test_cohort_is_empty_for_domain_without_nameservers(lake):
    assert investigate.cohort(lake, "studio.xa", by="ns_apex").isEmpty()


def test_search(output_of):
    result_df = output_of(
        "search",
        "--term",
        "has_dnssec",
        "true",
        "--has",
        "mx_records",
        "--fields",
        "tld",
        "ns_apex",
    )
    assert tuples(result_df) == [(1, 1, "xa", "shop.xa", "Other.example")]


def test_timeline(output_of):
    assert tuples(output_of("lookup", "timeline", "toponly.xa"), "response") == [
        ("mail.gone.example",)
    ]


def test_certificate_trend(output_of):
    assert tuples(
        output_of("lookup", "certificates", "flux.xa"), "first_seen", "fqdn_count"
    ) == [(may(-10), 2)]


def test_latest_records(output_of):
    result_df = output_of("lookup", "records", "WWW.Toponly.xa.")
    assert tuples(result_df, "asked_name", "response", "is_current") == [
        ("www.toponly.xa", "mail.gone.example", True)
    ]


def test_certified_names_date_range_includes_archived_days(output_of):
    result_df = output_of("lookup", "certified", "flux.xa", "--last", "2026-04-20")
    assert set(tuples(result_df, "observed_date", "first_seen")) == {
        (may(-10), may(-10))
    }


def test_reverse_dns_lookup_by_cidr_block(output_of, lake):
    result_df = output_of("lookup", "reverse", "10.20.0.10/32", "--first", "2026-05-01")
    ptr_df = lake.reverse_dns.read().filter(
        "ip4 = 169082890 AND observed_date >= '2026-05-01'"
    )
    expected = [("10.20.0.10", *row) for row in tuples(ptr_df.select("ptr").distinct())]
    assert expected and tuples(result_df, "ip", "ptr") == expected


@pytest.mark.parametrize(
    "lookup", [investigate.latest_records, investigate.certified_names]
)
def test_name_lookup_uses_predicate_pushdown(stored, monkeypatch, lookup):
    plans = []
    for module in (investigate, investigate.certificates):
        monkeypatch.setattr(
            module, "materialize", lambda df: plans.append(get_physical_plan(df)) or df
        )
    lookup(stored.lake, "www.shop.xa", stored.suffixes)
    assert "EqualTo(apex,shop.xa)" in plans[1]


def test_cidr_lookup_uses_predicate_pushdown(lake):
    assert "GreaterThanOrEqual(ip4,169082880)" in get_physical_plan(
        investigate.reverse_names(lake, "10.20.0.0/24")
    )


def test_check_passes_for_loaded_date_and_fails_for_missing_date(root, odd_dir):
    args = ["check", "--root", root, "--lookups", odd_dir, "--dates"]
    assert (cli.main([*args, "2026-05-29"]), cli.main([*args, "2026-05-24"])) == (0, 1)


def test_similar_names(output_of):
    assert tuples(output_of("lookup", "similar", "studio"), "fqdn") == [
        ("stadia.xa",),
        ("studio.xa",),
    ]


def test_address_blocks(output_of):
    blocks = tuples(
        output_of("lookup", "address", "10.20.0.10").filter("feed = 'delegated'"),
        "block",
    )
    assert blocks == [("0.0.0.0/0",), ("10.20.0.8/30",)]


def test_retired_folders_are_not_referenced_by_any_table(lake, root, capsys):
    cli.main(["retired", "--root", root])
    retired_paths = set(capsys.readouterr().out.splitlines())
    assert retired_paths
    assert not retired_paths & {
        f"{table.folder.path}/{piece.path}"
        for table in lake.tables()
        for piece in table.pieces()
    }


def test_query_prints_results(odd_dir, capsys):
    assert cli.main(["query", "ct_log_gaps", odd_dir]) == 0
    assert "missing_entries" in capsys.readouterr().out


def test_query_accepts_date_and_query_specific_arguments(odd_dir, capsys):
    for day, expect_match in (("2026-05-29", True), ("2020-01-01", False)):
        cli.main(
            ["query", "search_names", odd_dir, "--date", day, "--set", "texts=stadia"]
        )
        assert ("stadia.xa" in capsys.readouterr().out) == expect_match
    with pytest.raises(SystemExit, match="takes no day"):
        cli.main(["query", "ct_log_gaps", odd_dir, "--date", "2026-05-29"])


def test_commands_preserve_existing_session_config(spark, root):
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"


def test_failed_job_returns_nonzero_exit_code(tmp_path):
    assert (
        cli.main(
            [
                "run",
                "cctld_corpus_weekly_build",
                "--date",
                "2026-05-29",
                "--root",
                str(tmp_path),
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    ("page", "names"), [("queries.md", QUERIES), ("operations.md", daily.JOBS)]
)
def test_all_queries_and_jobs_are_documented(page, names):
    text = (Path(__file__).parents[1] / "docs" / page).read_text()
    assert [name for name in names if f"`{name}`" not in text] == []
