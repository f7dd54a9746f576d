"""Jobs that ingest IP address registry files into CIDR block tables."""

from collections.abc import Collection

from apexwatch.operators.common import union_all
from apexwatch.operators.registries import delegated_blocks, parse_whois, whois_blocks
from apexwatch.plans.context import JobRun, load_with_failure_isolation, job
from apexwatch.scratch import materialize
from apexwatch.storage.lake import to_quarantine_records
from apexwatch.storage.ledger import JobResult


@job("registry_daily_ingest", feeds=["delegations"])
def ingest_delegations(
    run: JobRun, registries: Collection[str] | None = None, catch_up: bool = False
) -> JobResult:
    """Upsert the day's delegated IPv4 blocks. Registries that fail to load are reported and keep their existing blocks."""
    feed = run.landing.delegations
    requested = set(registries or (pub.source for pub in feed.publications()))
    pending = [pub for pub in run.due(feed, catch_up) if pub.source in requested]

    parsed_dfs = []

    def parse_registries(sources: list[str]) -> None:
        lines = feed.read(pub for pub in pending if pub.source in sources)
        parsed_dfs.append(materialize(delegated_blocks(lines)))

    errors = load_with_failure_isolation(
        {pub.source for pub in pending}, parse_registries
    )
    latest_loaded_day = {}
    if parsed_dfs:
        blocks = union_all(parsed_dfs)
        run.lake.delegated_blocks.add(blocks)
        latest_loaded_day = dict(
            blocks.groupBy("source").agg({"file_date": "max"}).collect()
        )

    latest_published_day = {pub.source: pub.day for pub in pending}
    loaded = {
        registry
        for registry, day in latest_loaded_day.items()
        if day == latest_published_day[registry]
    }
    details = {
        # A partially loaded day stays pending for the next catch-up run.
        "days": (
            [] if registries or errors else sorted({str(pub.day) for pub in pending})
        ),
        "loaded": sorted(loaded),
        "gave_nothing": sorted(requested - loaded),
        "errors": errors,
    }
    return JobResult(run.lake.delegated_blocks.read().count(), details=details)


@job("whois_jsonl_ingest", feeds=["whois"])
def ingest_whois(run: JobRun, catch_up: bool = False) -> JobResult:
    """Upsert blocks from the day's compressed WHOIS JSON Lines files and quarantine invalid lines."""
    pending = run.due(run.landing.whois, catch_up)
    parsed = materialize(parse_whois(run.landing.whois.read(pending)))

    def upsert_blocks() -> int:
        run.lake.whois_blocks.add(whois_blocks(parsed))
        return run.lake.whois_blocks.read().count()

    rejected = to_quarantine_records(
        parsed.filter("NOT valid"), content="line", day="file_date", source="source"
    )
    return run.load_days({pub.day for pub in pending}, upsert_blocks, "whois", rejected)
