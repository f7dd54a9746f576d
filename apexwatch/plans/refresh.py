"""Daily incremental refresh of the finalized documents, for deployments whose feeds arrive as Parquet tables."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.times import utc_day
from apexwatch.operators import certificates, documents, rankings, records, scoring
from apexwatch.operators.snapshots import SnapshotFeeds
from apexwatch.plans import bulk_dns, corpus_upkeep
from apexwatch.plans.context import JobError, JobRun, job
from apexwatch.session import run_concurrently
from apexwatch.sources.tables import read_table
from apexwatch.storage.ledger import JobResult
from apexwatch.streaming.batches import format_batch_name


@job("corpus_daily_refresh")
def refresh_corpus(
    run: JobRun, tables: str, policy: scoring.Policy = scoring.DEFAULT_POLICY
) -> JobResult:
    """Load rows dated after the last refresh from the feed ``tables``, then finalize the documents in one rewrite.

    TLDs with a new snapshot are rebuilt from scratch; the others keep their documents and existing enrichment.
    Dates must be refreshed in order, and only the latest can be rerun.
    """
    spark = run.platform.spark
    lake = run.lake
    suffixes = run.suffixes
    refreshed_days = lake.ledger.finished_days(run.job)
    if max(refreshed_days, default=run.day) > run.day:
        raise JobError(
            f"the documents have already been refreshed for {max(refreshed_days)}"
        )
    watermark = max(refreshed_days, default=None)

    def read_incremental(table_name: str, date_col: Column) -> DataFrame:
        df = read_table(spark, tables, table_name).filter(date_col <= run.day)
        return df.filter(date_col > watermark) if watermark else df

    def publish_snapshots() -> None:
        list_lines_df = read_incremental("apex_list_lines", F.col("list_date"))
        zone_lines_df = read_incremental("zone_lines", F.col("snapshot_date"))
        previous_snapshots = lake.corpus.newest(as_of=watermark or date.min)
        baseline = lake.corpus.table.read_pieces(previous_snapshots), {
            partition.tld for partition in previous_snapshots
        }
        lake.corpus.publish(
            SnapshotFeeds(list_lines_df, zone_lines_df, suffixes).current_corpus(
                run.day, baseline
            )
        )

    def load_dns() -> None:
        measurements_df = records.normalize_measurements(
            read_incremental("dns_measurements", F.col("data_date")), suffixes
        )
        stored_df = lake.history.backfill(measurements_df)
        bulk_dns.summarize_records(
            run.platform, stored_df, single_day=watermark == run.day - timedelta(1)
        )

    def load_ranking() -> None:
        lake.ranking.replace(
            rankings.parse_ranking(
                read_incremental("ranking_lines", F.col("observed_date")), suffixes
            )
        )

    def load_certificates() -> None:
        # Name the batch after its starting watermark so that a retry overwrites any failed attempt from that point.
        batch_name = format_batch_name(run.job, (watermark or date.min).toordinal())
        observations_df = certificates.extract_observations(
            read_incremental("ct_certificates", utc_day("observed_at")), suffixes
        )
        lake.certified_values.add(
            certificates.certified_values(
                lake.certificates.store(observations_df, batch_name)
            ),
            batch_name,
        )

    run_concurrently(
        spark, publish_snapshots, load_dns, load_ranking, load_certificates
    )

    def enrich_and_finalize(documents_df: DataFrame) -> DataFrame:
        enriched_df = documents.enrich_from_records(
            documents_df, lake.history.on_day(run.day), run.day
        )
        return corpus_upkeep.finalize_documents(run.platform, enriched_df, policy)

    row_count = lake.corpus.rewrite(enrich_and_finalize).count()
    return JobResult(
        row_count, row_count, {"loaded_after": watermark and str(watermark)}
    )
