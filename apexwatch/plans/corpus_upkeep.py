"""Jobs that enrich the current documents from other datasets and report on them.

They read the incremental aggregates maintained during ingestion, and never scan the history or certificate archive.
"""

from pyspark.sql import DataFrame

from apexwatch.environment import Platform
from apexwatch.operators import brands, certificates, corpus_reports, scoring, snapshots
from apexwatch.operators.documents import update_documents
from apexwatch.plans.bulk_dns import JOB_BY_BASIS
from apexwatch.plans.context import JobRun, job
from apexwatch.plans.corpus_builds import CORPUS_BUILDS, refresh_statistics
from apexwatch.plans.live_feeds import ingest_certificates, ingest_zone_events
from apexwatch.plans.own_lookups import ingest_ranking
from apexwatch.scratch import materialize
from apexwatch.storage.lake import DataLake
from apexwatch.storage.ledger import JobResult
from apexwatch.storage.table import build_partition_filter

_UPSTREAM_JOBS = (
    *CORPUS_BUILDS,
    *JOB_BY_BASIS.values(),
    ingest_ranking,
    ingest_certificates,
    ingest_zone_events,
)


def finalize_documents(
    platform: Platform, documents_df: DataFrame, policy: scoring.Policy
) -> DataFrame:
    """Add certificate aggregates to the current documents, then consolidate and score them."""
    cert_aggregates_df = materialize(_read_certificate_aggregates(platform.lake))
    consolidated_df = _consolidate_documents(
        platform.lake,
        update_documents(documents_df, cert_aggregates_df),
        cert_aggregates_df,
    )
    return _score_documents(platform, consolidated_df, policy)


def _read_certificate_aggregates(lake: DataLake) -> DataFrame:
    return certificates.document_aggregates(lake.certified_values.read())


def _consolidate_documents(
    lake: DataLake, documents_df: DataFrame, cert_aggregates_df: DataFrame
) -> DataFrame:
    ranking_dates = {partition.observed_date for partition in lake.ranking.pieces()}
    latest_date = max(
        ranking_dates.difference(lake.ledger.unfinished_days(ingest_ranking.name)),
        default=None,
    )
    ranking_df = lake.ranking.read(build_partition_filter(observed_date=[latest_date]))
    lifetimes_df = lake.dns_lifetimes.read()
    registrations_df = lake.first_registrations.read()
    return corpus_reports.consolidate_documents(
        documents_df, ranking_df, cert_aggregates_df, lifetimes_df, registrations_df
    )


def _score_documents(
    platform: Platform, documents_df: DataFrame, policy: scoring.Policy
) -> DataFrame:
    matches_df = brands.match_brands(
        platform.lake.corpus.current(), platform.brand_terms
    )
    return scoring.score(
        scoring.with_brand_matches(documents_df, matches_df), policy
    ).select(*documents_df.columns)


@job("finish_corpus", follows=_UPSTREAM_JOBS)
def finish_corpus(
    run: JobRun, policy: scoring.Policy = scoring.DEFAULT_POLICY
) -> JobResult:
    """Publish the certificate aggregates, consolidate and score in a single rewrite of the documents."""
    row_count = run.lake.corpus.rewrite(
        lambda df: finalize_documents(run.platform, df, policy)
    ).count()
    return JobResult(row_count, row_count)


@job("ct_aggregates_publish", needs=[ingest_certificates], follows=CORPUS_BUILDS)
def publish_certificate_aggregates(run: JobRun) -> JobResult:
    """Update each domain's document with its exact certificate aggregates."""
    rewritten_df = run.lake.corpus.rewrite(
        lambda df: update_documents(df, _read_certificate_aggregates(run.lake))
    )
    updated_count = rewritten_df.filter("ct_first_seen IS NOT NULL").count()
    return JobResult(updated_count, updated_count)


@job("consolidate_domains", follows=_UPSTREAM_JOBS)
def consolidate_domains(run: JobRun) -> JobResult:
    """Refresh the ranking, certificate, DNS-history and registration fields of every current document.

    Partially written loads are ignored.
    """
    lake = run.lake
    row_count = lake.corpus.rewrite(
        lambda df: _consolidate_documents(lake, df, _read_certificate_aggregates(lake))
    ).count()
    return JobResult(row_count, row_count)


@job(
    "score_domains",
    follows=[*_UPSTREAM_JOBS, publish_certificate_aggregates, consolidate_domains],
)
def score_domains(
    run: JobRun, policy: scoring.Policy = scoring.DEFAULT_POLICY
) -> JobResult:
    """Store brand matches, signals, categories, a risk score and a risk band on every current document."""
    row_count = run.lake.corpus.rewrite(
        lambda df: _score_documents(run.platform, df, policy)
    ).count()
    return JobResult(row_count, row_count)


@job("case_file_export", needs=[finish_corpus, score_domains])
def export_case_files(run: JobRun) -> JobResult:
    """Overwrite the export of risky domains and their evidence, as JSON Lines partitioned by risk band."""
    lake = run.lake
    exported_df = lake.case_files.replace(
        corpus_reports.case_files(
            lake.corpus.current(), _read_certificate_aggregates(lake)
        )
    )
    return JobResult(exported_df.count(), details={"folder": lake.case_files.path})


@job("corpus_stats", follows=[*CORPUS_BUILDS, *JOB_BY_BASIS.values()])
def update_statistics(run: JobRun) -> JobResult:
    """Recompute and overwrite the per-TLD statistics of the current documents."""
    return JobResult(refresh_statistics(run.lake).count())


@job("retain_snapshots", follows=CORPUS_BUILDS)
def prune_snapshots(run: JobRun, keep: int = snapshots.RETAINED_SNAPSHOTS) -> JobResult:
    """Retain only the latest ``keep`` snapshots of each TLD."""
    return JobResult(
        0,
        details={
            "pruned": [
                f"{partition.tld} {partition.index_date}"
                for partition in run.lake.corpus.prune(keep)
            ]
        },
    )
