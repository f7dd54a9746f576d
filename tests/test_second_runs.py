"""Tests that retries, backfills and reruns are order-independent and leave no data unprocessed."""

import pytest

from apexwatch.plans import address_blocks, corpus_builds, daily, refresh
from apexwatch.plans.context import JobError
from apexwatch.plans.scope import covers_scope, get_scope
from apexwatch.storage.ledger import JobResult
from tests.support import crash, history, land_text, may, tuples
from tests.test_jobs import land_zone


@pytest.mark.parametrize(
    ("option", "narrow", "wide"),
    [
        ("sources", ["xa"], None),
        ("tlds", ["xa"], {"xb", "xa"}),
        ("registries", ["north"], None),
        ("exclude", ["xa", "xb"], ["xb"]),
        ("enrich_limit", 1, 0),
        ("address_limit", 1, 2),
        ("targets", 10, 11),
        ("skip_enrichment", True, False),
        ("skip_publishing", True, False),
        ("catch_up", False, True),
        ("followers", [], [crash]),
    ],
)
def test_wider_scope_covers_narrower_scope_but_not_vice_versa(option, narrow, wide):
    narrow = get_scope({option: narrow})
    wide = get_scope({option: wide})
    assert (
        covers_scope(wide, narrow)
        and covers_scope(narrow, narrow)
        and covers_scope(wide, wide)
        and not covers_scope(narrow, wide)
    )


def test_run_before_file_arrives_does_not_mark_job_or_downstream_jobs_complete(
    platform,
):
    job_names = ["ranking_daily_ingest", "forward_dns_daily_ingest"]
    assert daily.run_jobs(platform, may(29), job_names)[0].output_rows == 0
    land_text(platform.landing.ranking, "", 29, ["1,a.xa"])
    assert daily.run_jobs(platform, may(29), job_names)[0].output_rows == 1
    assert tuples(platform.lake.name_targets.read(), "fqdn") == [("a.xa",)]


def test_redelivered_file_is_reprocessed(platform):
    for line, expected_loaded in (
        ("<html>", []),
        ("north|QM|ipv4|10.0.2.0|256|20200101|allocated|holder", ["north"]),
    ):
        land_text(platform.landing.delegations, "north", 29, [line])
        assert (
            address_blocks.ingest_delegations(platform, may(29)).details["loaded"]
            == expected_loaded
        )


def test_excluded_zone_is_built_by_next_unfiltered_run(platform):
    for tld in ("xa", "xb"):
        land_zone(platform, tld, 29, "a")
    corpus_builds.build_zone_corpus(platform, may(29), exclude=["xb"])
    assert corpus_builds.build_zone_corpus(platform, may(29)).details == {
        "built": ["xb"],
        "skipped": ["xa"],
    }


def test_refresh_rejects_date_before_latest_refresh(platform, odd_dir):
    platform.lake.ledger.run(refresh.refresh_corpus.name, may(29), lambda: JobResult(0))
    with pytest.raises(JobError, match="already been refreshed"):
        refresh.refresh_corpus(platform, may(28), tables=odd_dir)
