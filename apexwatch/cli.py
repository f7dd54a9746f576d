"""The ``apexwatch`` command: run jobs and streams, look things up in the lake, and run ready-made queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from apexwatch import investigate
from apexwatch.environment import Platform
from apexwatch.operators.records import BASES, HOST_TYPES
from apexwatch.operators.scoring import Policy
from apexwatch.operators.search import Filter
from apexwatch.plans import bulk_dns, daily
from apexwatch.queries.catalog import QUERIES
from apexwatch.scratch import materialize
from apexwatch.session import build_session
from apexwatch.sources import replay
from apexwatch.streaming import certificate_stream, zone_stream

LOOKUP_COMMANDS = {
    "domain": investigate.document,
    "records": investigate.latest_records,
    "timeline": investigate.timeline,
    "cohort": investigate.cohort,
    "certificates": investigate.certificate_trend,
    "certified": investigate.certified_names,
    "similar": investigate.similar_names,
    "address": investigate.address_blocks,
    "reverse": investigate.reverse_names,
}


def _read_policy(path: str) -> Policy:
    return Policy.from_dict(json.loads(Path(path).read_text()))


# Each job is given those of these options that it knows.
JOB_OPTIONS = {
    "sources": {"nargs": "+", "help": "load only these DNS sources"},
    "tlds": {"nargs": "+", "help": "load only these country lists"},
    "exclude": {"nargs": "+", "help": "leave out these zones"},
    "short_form": {
        "action": "store_true",
        "help": "also read zone lines that depend on earlier ones",
    },
    "registries": {"nargs": "+", "help": "load only these address registries"},
    "look_back": {
        "type": int,
        "help": "days in which to look for a source's newest file",
    },
    "catch_up": {
        "action": "store_true",
        "help": "also load the landed days that no run has loaded yet",
    },
    "enrich_limit": {
        "type": int,
        "help": "apply at most this many DNS profiles; 0 for all",
    },
    "skip_enrichment": {
        "action": "store_true",
        "help": "load DNS records but leave the documents alone",
    },
    "skip_publishing": {
        "action": "store_true",
        "help": "load country lists but publish no snapshot",
    },
    "raw_leaves": {
        "action": "store_true",
        "help": "decode raw log leaves instead of reading decoded entries",
    },
    "targets": {"type": int, "help": "how many ranked domains to look up"},
    "address_limit": {"type": int, "help": "look up at most this many addresses"},
    "keep": {"type": int, "help": "snapshots to keep per TLD"},
    "retention_days": {"type": int, "help": "age at which DNS history expires"},
    "policy": {"type": _read_policy, "help": "JSON file with scoring rules and bands"},
    "held_out_days": {
        "type": int,
        "help": "days of newest verdicts on which the classifier is tested",
    },
    "tables": {"help": "folder of feed tables from which corpus_daily_refresh loads"},
}

# How the JSON of a query's argument becomes its value, where that takes more than parsing.
QUERY_ARGUMENT_PARSERS = {
    **dict.fromkeys(("day", "first", "last"), date.fromisoformat),
    "policy": Policy.from_dict,
    "filters": lambda filters: {
        name: Filter(**fields) for name, fields in filters.items()
    },
    "hosts": lambda hosts: list(map(tuple, hosts)),
}


def _query_argument(text: str) -> tuple[str, object]:
    """``NAME=VALUE``, where the value is JSON or else plain text."""
    name, _, value = text.partition("=")
    with suppress(json.JSONDecodeError):
        value = json.loads(value)
    return name, (
        QUERY_ARGUMENT_PARSERS[name](value) if name in QUERY_ARGUMENT_PARSERS else value
    )


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run jobs for a day: the named ones, all of them, or else those that load the feeds."""
    names = args.jobs or (daily.SCHEDULE if args.all else daily.FEED_JOB_NAMES)
    options = {name: value for name, value in vars(args).items() if name in JOB_OPTIONS}
    reports = daily.run_jobs(
        _create_platform(spark, args),
        args.date,
        names,
        force=args.force,
        options=options,
    )
    for report in reports:
        print(json.dumps(report._asdict()))
    return int(any(report.status != "ok" for report in reports))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Catch up on the missed and partly loaded days of the DNS feeds."""
    for attempt in bulk_dns.backfill(
        _create_platform(spark, args), args.first, args.last, args.bases
    ):
        print(json.dumps(asdict(attempt), default=str))


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the stored DNS tables against the landed feed, and list the source-days that fail."""
    checked = bulk_dns.check_stored_loads(
        _create_platform(spark, args), days=args.dates, sources=args.sources
    )
    failed = materialize(checked.filter("NOT passed"))
    _write_or_show(failed, args)
    return int(not failed.isEmpty())


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the attempts in the run ledger."""
    ledger = _create_platform(spark, args).lake.ledger
    for job in daily.JOBS:
        for attempt in ledger.attempts(job, args.date):
            print(json.dumps(asdict(attempt), default=str))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the certificate logs and the live zone feed until stopped."""
    platform = _create_platform(spark, args)
    pace = {"files_per_batch": args.files_per_batch, "every": args.every}
    certificate_stream.start(platform, raw_leaves=args.raw_leaves, **pace)
    zone_stream.start(platform, **pace)
    spark.streams.awaitAnyTermination()


def pivot(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the domains on an address, nameserver or mail host."""
    _write_or_show(
        investigate.domains_on_host(
            _create_platform(spark, args).lake, args.type, args.host
        ),
        args,
    )


def lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what the lake knows about a domain, a text or an address."""
    platform = _create_platform(spark, args)
    answer = LOOKUP_COMMANDS[args.kind]
    given = {
        name: day for name in ("as_of", "first", "last") if (day := getattr(args, name))
    }
    if "suffixes" in inspect.signature(answer).parameters:
        given["suffixes"] = platform.suffixes
    _write_or_show(
        answer(platform.lake, args.subject, **_validate_arguments(answer, given)), args
    )


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the current documents that have given field values."""
    wanted = Filter(terms=dict(args.term), exists=args.has)
    lake = _create_platform(spark, args).lake
    _write_or_show(
        investigate.search_documents(lake, wanted, args.fields, args.size, args.as_of),
        args,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of archived feed tables."""
    given = dict(args.set) | ({"day": args.date} if args.date else {})
    _write_or_show(
        QUERIES[args.name](
            spark, args.tables, **_validate_arguments(QUERIES[args.name], given)
        ),
        args,
    )


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Lay archived feed tables out in the landing folder, for a backfill or a rehearsal."""
    replay.land_tables(spark, args.tables, _create_platform(spark, args).landing)


def retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the paths that no table uses any more."""
    for table in _create_platform(spark, args).lake.tables():
        for path in table.retired_paths():
            print(path)


def _validate_arguments(function: Callable, given: dict) -> dict:
    """The arguments, with a lone text as a list where the function takes several. Unknown ones end the command."""
    _, _, *parameters = inspect.signature(function).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if unknown := sorted(given.keys() - defaults.keys()):
        raise SystemExit(
            f"{function.__name__} takes no {', '.join(unknown)}; its arguments are {list(defaults)}"
        )
    return {
        name: (
            [value]
            if isinstance(value, str) and isinstance(defaults[name], tuple)
            else value
        )
        for name, value in given.items()
    }


def _create_platform(spark: SparkSession, args: argparse.Namespace) -> Platform:
    landing = args.landing or f"{args.root}/landing"
    lookups = args.lookups or f"{args.root}/lookups"
    return Platform(spark, f"{args.root}/lake", landing, lookups, args.archive)


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.save(args.output, format=args.format)
    else:
        rows.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    places = argparse.ArgumentParser(add_help=False)
    places.add_argument(
        "--root", required=True, help="folder that holds lake/, landing/ and lookups/"
    )
    places.add_argument(
        "--landing", help="where the raw feeds arrive, if not under the root"
    )
    places.add_argument(
        "--lookups",
        help="where suffix rules, brands and verdicts lie, if not under the root",
    )
    places.add_argument(
        "--archive", help="where past certificate days go, if not into the lake"
    )

    results = argparse.ArgumentParser(add_help=False)
    results.add_argument(
        "--output", help="write all rows to this new folder instead of showing some"
    )
    results.add_argument("--format", choices=["parquet", "json"], default="parquet")
    results.add_argument("--rows", type=int, default=50, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="apexwatch", description="DNS and domain-name analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True)

    def command(
        handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__, help=handler.__doc__, parents=parents
        )
        added.set_defaults(handler=handler)
        return added

    yesterday = datetime.now(UTC).date() - timedelta(1)
    running = command(run, places)
    running.add_argument(
        "jobs", nargs="*", choices=list(daily.JOBS), metavar="job", help="%(choices)s"
    )
    running.add_argument(
        "--date",
        type=date.fromisoformat,
        default=yesterday,
        help="by default, yesterday in UTC",
    )
    running.add_argument(
        "--all",
        action="store_true",
        help="also run the jobs that follow the feed loads",
    )
    running.add_argument(
        "--force", action="store_true", help="run again even if the day is done"
    )
    for name, settings in JOB_OPTIONS.items():
        running.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **settings
        )

    catching_up = command(backfill, places)
    catching_up.add_argument("first", type=date.fromisoformat)
    catching_up.add_argument("last", type=date.fromisoformat)
    catching_up.add_argument("--bases", nargs="+", choices=BASES, default=BASES)

    checking = command(check, places, results)
    checking.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="only these days"
    )
    checking.add_argument("--sources", nargs="+", help="only these sources")

    command(status, places).add_argument(
        "--date", type=date.fromisoformat, help="only this day"
    )

    streaming = command(stream, places)
    streaming.add_argument("--raw-leaves", **JOB_OPTIONS["raw_leaves"])
    streaming.add_argument(
        "--every", default="1 minute", help="time between micro-batches"
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="largest number of files in a micro-batch"
    )

    pivoting = command(pivot, places, results)
    pivoting.add_argument("type", choices=HOST_TYPES)
    pivoting.add_argument("host")

    looking_up = command(lookup, places, results)
    looking_up.add_argument("kind", choices=list(LOOKUP_COMMANDS))
    looking_up.add_argument("subject")
    looking_up.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="use the snapshots that were current on this day",
    )
    looking_up.add_argument(
        "--first", type=date.fromisoformat, help="first day of a range"
    )
    looking_up.add_argument(
        "--last", type=date.fromisoformat, help="last day of a range"
    )

    searching = command(search, places, results)
    searching.add_argument(
        "--term", nargs=2, action="append", default=[], metavar=("FIELD", "VALUE")
    )
    searching.add_argument(
        "--has", nargs="+", default=[], help="fields that must not be empty"
    )
    searching.add_argument(
        "--fields", nargs="+", default=[], help="fields to return beside the name"
    )
    searching.add_argument(
        "--size", type=int, default=100, help="how many hits to return"
    )
    searching.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.max,
        help="search that day's snapshots",
    )

    querying = command(query, results)
    querying.add_argument(
        "name", choices=list(QUERIES), metavar="name", help="%(choices)s"
    )
    querying.add_argument("tables", help="folder of archived feed tables")
    querying.add_argument(
        "--date", type=date.fromisoformat, help="the day to report on"
    )
    querying.add_argument(
        "--set", nargs="+", type=_query_argument, default=[], metavar="NAME=VALUE"
    )

    command(land, places).add_argument("tables", help="folder of archived feed tables")
    command(retired, places)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job failed or was blocked, or if a check failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("apexwatch").setLevel(logging.INFO)
    return args.handler(build_session(args.master), args) or 0
