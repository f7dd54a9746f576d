"""Single entry point for running jobs, either by name or as the full daily schedule."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Literal, NamedTuple

from apexwatch.environment import Platform
from apexwatch.plans import (
    address_blocks,
    bulk_dns,
    corpus_builds,
    corpus_upkeep,
    housekeeping,
    live_feeds,
    own_lookups,
    refresh,
    training,
)

log = logging.getLogger(__name__)

FEED_JOBS = (
    corpus_builds.build_list_corpus,
    corpus_builds.build_zone_corpus,
    own_lookups.ingest_ranking,
    own_lookups.ingest_forward_dns,
    own_lookups.ingest_reverse_dns,
    live_feeds.ingest_certificates,
    address_blocks.ingest_delegations,
    bulk_dns.ingest_toplist_dns,
    bulk_dns.ingest_zone_dns,
)
DOWNSTREAM_JOBS = (
    address_blocks.ingest_whois,
    own_lookups.ingest_address_sweep,
    live_feeds.ingest_zone_events,
    bulk_dns.ingest_hosts,
    bulk_dns.rank_prefixes,
    corpus_upkeep.finish_corpus,
    corpus_upkeep.export_case_files,
    corpus_upkeep.update_statistics,
    training.retrain_classifier,
    training.classify_domains,
    live_feeds.archive_certificates,
    bulk_dns.expire_history,
    corpus_upkeep.prune_snapshots,
    housekeeping.fold_tables,
)
# Run only when requested by name. The first three are the steps of finish_corpus, each with its own rewrite.
ON_DEMAND_JOBS = (
    corpus_upkeep.publish_certificate_aggregates,
    corpus_upkeep.consolidate_domains,
    corpus_upkeep.score_domains,
    refresh.refresh_corpus,
)
FEED_JOB_NAMES = tuple(job.name for job in FEED_JOBS)
SCHEDULE = tuple(job.name for job in (*FEED_JOBS, *DOWNSTREAM_JOBS))
JOBS = {job.name: job for job in (*FEED_JOBS, *DOWNSTREAM_JOBS, *ON_DEMAND_JOBS)}


class JobReport(NamedTuple):
    """The outcome of one job. The status is ``blocked`` if a required upstream job did not succeed."""

    job: str
    position: int
    status: Literal["ok", "failed", "blocked"]
    output_rows: int | None = None
    documents_updated: int | None = None


def run_jobs(
    platform: Platform,
    day: date,
    job_names: Sequence[str] = FEED_JOB_NAMES,
    *,
    force: bool = False,
    options: Mapping[str, object] | None = None,
) -> list[JobReport]:
    """Run the named jobs sequentially, passing each the ``options`` that it accepts.

    A failure is recorded and reported, and blocks only the jobs that require the failed job.
    """
    options = options or {}
    jobs = [JOBS[name] for name in job_names]
    if unknown_options := set(options).difference(*(job.options for job in jobs)):
        raise ValueError(
            f"none of these jobs takes: {', '.join(sorted(unknown_options))}"
        )

    reports = []
    for position, job in enumerate(jobs, 1):
        if any(
            JOBS[report.job] in job.needs and report.status != "ok"
            for report in reports
        ):
            reports.append(JobReport(job.name, position, "blocked"))
            continue
        try:
            attempt = job(
                platform,
                day,
                force=force,
                **{name: options[name] for name in job.options & set(options)},
            )
        except Exception:
            log.exception("%s failed for %s", job.name, day)
            reports.append(JobReport(job.name, position, "failed"))
        else:
            reports.append(
                JobReport(
                    job.name,
                    position,
                    "ok",
                    attempt.output_rows,
                    attempt.documents_updated,
                )
            )
    return reports
