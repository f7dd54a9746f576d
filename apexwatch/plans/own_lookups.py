"""Jobs for the platform's own DNS lookups: forward lookups of ranked domains, then reverse lookups of their addresses.

DNS resolution happens outside Spark. A job writes the target list and ingests the answers that have landed for it.
"""

from datetime import date

from apexwatch.operators import lookups, rankings
from apexwatch.plans.context import JobRun, job
from apexwatch.storage.lake import to_quarantine_records
from apexwatch.storage.ledger import JobResult
from apexwatch.storage.table import PartitionFilter, Table, build_partition_filter


@job("ranking_daily_ingest", feeds=["ranking"])
def ingest_ranking(run: JobRun, catch_up: bool = False) -> JobResult:
    """Load the day's ``rank,domain`` files into the ranking table and quarantine invalid lines."""
    feed_partitions = run.due(run.landing.ranking, catch_up)
    days = {partition.day for partition in feed_partitions}
    lines_df = run.landing.ranking.read(feed_partitions)

    def write_ranking() -> int:
        return run.lake.ranking.replace(
            rankings.parse_ranking(lines_df, run.suffixes),
            build_partition_filter(observed_date=days),
        ).count()

    rejected_df = to_quarantine_records(
        rankings.get_rejected_lines(lines_df), content="line", day="observed_date"
    )
    return run.load_days(days, write_ranking, "ranking", rejected_df)


@job("forward_dns_daily_ingest", needs=[ingest_ranking], feeds=["answers"])
def ingest_forward_dns(run: JobRun, targets: int = rankings.TOP_DOMAINS) -> JobResult:
    """Ingest the DNS answers for the top domains in the latest ranking, as observed on that ranking's date."""
    lake, feed = run.lake, run.landing.answers
    day, day_filter = _get_latest_partition(lake.ranking)
    targets_df = lake.name_targets.replace(
        rankings.get_lookup_targets(lake.ranking.read(day_filter), targets), day_filter
    )
    answers_df = lookups.newest_answers(
        lookups.clean_answers(feed.read(feed.on_day(day)), run.suffixes)
    )
    lake.dns_observations.add(
        answers_df.join(targets_df, ["fqdn", "observed_date"], "left_semi")
    )
    stored_df = lake.dns_observations.read(day_filter).join(
        targets_df, ["fqdn", "observed_date"], "left_semi"
    )
    return JobResult(stored_df.count(), details={"observed_date": str(day)})


@job(
    "reverse_dns_daily_ingest",
    needs=[ingest_forward_dns],
    feeds=["answers", "ptr_answers"],
)
def ingest_reverse_dns(run: JobRun, address_limit: int | None = None) -> JobResult:
    """Ingest the PTR records for the addresses in the latest forward lookups. Reports the number of targets.

    The resolver also returns answers for nameservers and mail hosts. Their addresses are targets too, so all
    landed answers are first merged into the latest observations.
    """
    lake, feed = run.lake, run.landing.ptr_answers
    last_stored_day, _ = _get_latest_partition(lake.dns_observations.partials)
    if recent_partitions := [
        partition
        for partition in run.landing.answers.publications()
        if partition.day >= (last_stored_day or date.min)
    ]:
        lake.dns_observations.add(
            lookups.clean_answers(
                run.landing.answers.read(recent_partitions), run.suffixes
            )
        )

    day, day_filter = _get_latest_partition(lake.dns_observations.partials)
    targets_df = lookups.address_targets(
        lake.dns_observations.read(day_filter), address_limit
    )
    addresses_df = lake.address_targets.replace(targets_df, day_filter)
    ptr_answers_df = lookups.newest_ptr_answers(
        lookups.clean_ptr_answers(feed.read(feed.on_day(day)), run.suffixes)
    )
    lake.reverse_dns.add(
        ptr_answers_df.join(addresses_df, ["ip4", "observed_date"], "left_semi")
    )
    return JobResult(addresses_df.count(), details={"observed_date": str(day)})


@job("bulk_reverse_dns_ingest", feeds=["ptr_answers"])
def ingest_address_sweep(run: JobRun, catch_up: bool = False) -> JobResult:
    """Upsert all of the day's reverse lookups and quarantine those with invalid addresses."""
    feed_partitions = run.due(run.landing.ptr_answers, catch_up)
    days = {partition.day for partition in feed_partitions}
    answers_df = run.landing.ptr_answers.read(feed_partitions)

    def upsert_answers() -> int:
        run.lake.reverse_dns.add(lookups.clean_ptr_answers(answers_df, run.suffixes))
        return run.lake.reverse_dns.read(
            build_partition_filter(observed_date=days)
        ).count()

    rejected_df = to_quarantine_records(
        lookups.rejected_ptr_answers(answers_df),
        content="to_json(struct(*))",
        day="observed_date",
    )
    return run.load_days(days, upsert_answers, "ptr_answers", rejected_df)


def _get_latest_partition(table: Table) -> tuple[date | None, PartitionFilter]:
    latest_date = max(
        (partition.observed_date for partition in table.pieces()), default=None
    )
    return latest_date, build_partition_filter(observed_date=[latest_date])
