"""Shared job infrastructure: run tracking in the ledger and failure isolation for bad input."""

import hashlib
import inspect
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from apexwatch.environment import Platform
from apexwatch.operators.publications import LOOKBACK_DAYS, window_start
from apexwatch.operators.suffixes import SuffixList
from apexwatch.plans.scope import covers_scope, get_scope
from apexwatch.scratch import scratch_scope
from apexwatch.session import run_concurrently, even_tasks
from apexwatch.sources.landing import DatePartitionedFeed, LandingZone, FeedPartition
from apexwatch.storage.lake import DataLake
from apexwatch.storage.ledger import JobAttempt, JobResult
from apexwatch.storage.table import build_partition_filter

log = logging.getLogger(__name__)


class JobError(RuntimeError):
    """Raised when a job cannot complete with the available data."""


@dataclass(frozen=True)
class JobRun:
    """Execution context for a single attempt of a job on a given run date."""

    platform: Platform
    job: str
    day: date
    forced: bool

    @property
    def lake(self) -> DataLake:
        return self.platform.lake

    @property
    def landing(self) -> LandingZone:
        return self.platform.landing

    @property
    def suffixes(self) -> SuffixList:
        return self.platform.suffixes

    def due(self, feed: DatePartitionedFeed, catch_up: bool) -> list[FeedPartition]:
        """Return the feed partitions for the run date and, with ``catch_up``, for any date not recorded as loaded."""
        if not catch_up:
            return feed.on_day(self.day)
        loaded_days = {
            day
            for attempt in self.lake.ledger.attempts(self.job)
            for day in attempt.details.get("days", [])
        }
        return [
            partition
            for partition in feed.publications()
            if partition.day == self.day or str(partition.day) not in loaded_days
        ]

    def load_days(
        self,
        days: Collection[date],
        write_fn: Callable[[], int],
        feed_name: str,
        rejected_df: DataFrame,
    ) -> JobResult:
        """Concurrently run ``write_fn``, which returns a row count, and overwrite the feed's quarantine for ``days``."""
        quarantine = self.lake.rejects[feed_name]
        row_count, rejected_count = run_concurrently(
            self.platform.spark,
            write_fn,
            lambda: quarantine.replace(
                rejected_df, build_partition_filter(day=days)
            ).count(),
        )
        return JobResult(
            row_count,
            details={"days": sorted(map(str, days)), "rejected": rejected_count},
        )


@dataclass(frozen=True)
class Job:
    """A callable job that takes a platform, a run date, ``force`` and the options of its ``work`` function.

    Each attempt is recorded in the ledger. Unless forced, a call is skipped only if the last attempt for that date
    succeeded, covered the requested options and had the same inputs, so a row-limited, partial or premature run never
    marks a date as complete. The inputs are the data landed in the job's ``feeds`` under ``feed_keys``, and the runs of
    the upstream jobs in ``needs`` and ``follows``. Only the jobs in ``needs`` can block it.
    """

    name: str
    work: Callable[..., JobResult]
    needs: Sequence["Job"] = ()
    follows: Sequence["Job"] = ()
    feeds: Sequence[str] = ()
    feed_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def options(self) -> set[str]:
        """The names of the keyword options that the job accepts."""
        return set(inspect.signature(self.work).parameters) - {"run"}

    def __call__(
        self, platform: Platform, day: date, *, force: bool = False, **options
    ) -> JobAttempt:
        bound_args = inspect.signature(self.work).bind_partial(**options)
        bound_args.apply_defaults()
        scope = get_scope(bound_args.arguments)
        ledger = platform.lake.ledger
        last_attempt = ledger.last(self.name, day)
        if (
            not force
            and last_attempt
            and last_attempt.status == "ok"
            and covers_scope(last_attempt.scope, scope)
        ):
            if last_attempt.inputs == self._inputs(platform, day, last_attempt.scope):
                log.info("%s for %s is already done", self.name, day)
                return last_attempt
        run = JobRun(platform, self.name, day, force)
        inputs = self._inputs(platform, day, scope)
        with scratch_scope(platform.spark), even_tasks(platform.spark):
            return ledger.run(
                self.name,
                day,
                lambda: self.work(run, **options),
                scope=scope,
                inputs=inputs,
            )

    def _inputs(self, platform: Platform, day: date, scope: dict) -> dict:
        """Return a digest of the run's landed input and the latest attempt number of each upstream job."""
        start_date = window_start(day, scope.get("look_back", LOOKBACK_DAYS))
        date_range = (
            (date.min, date.max) if scope.get("catch_up") else (start_date, day)
        )
        feeds = (getattr(platform.landing, name) for name in self.feeds)
        fingerprints = [
            fingerprint
            for feed in feeds
            for fingerprint in feed.marks(day, *date_range, **self.feed_keys)
        ]
        upstream_attempts = (
            platform.lake.ledger.last(upstream.name, day)
            for upstream in (*self.needs, *self.follows)
        )
        digest = hashlib.sha256("\n".join(fingerprints).encode()).hexdigest()[:16]
        return {
            "landed": digest,
            **{
                attempt.job: attempt.attempt for attempt in upstream_attempts if attempt
            },
        }


def job(name: str, **dependencies) -> Callable[[Callable[..., JobResult]], Job]:
    """Return a decorator that turns a function taking a ``JobRun`` into a ``Job``."""
    return lambda job_fn: Job(name, job_fn, **dependencies)


def load_with_failure_isolation(
    sources: Collection[str], load_fn: Callable[[list[str]], object]
) -> dict[str, str]:
    """Load all sources in one batch, bisecting recursively on failure to isolate the failing sources.

    Returns the error message for each failed source. When nothing fails, the cluster runs one large job
    instead of one per source.
    """
    sources = sorted(sources)
    if not sources:
        return {}
    try:
        load_fn(sources)
    except Exception as error:
        if len(sources) == 1:
            log.exception("could not load %s", sources[0])
            return {sources[0]: f"{type(error).__name__}: {error}".partition("\n")[0]}
        midpoint = len(sources) // 2
        return load_with_failure_isolation(
            sources[:midpoint], load_fn
        ) | load_with_failure_isolation(sources[midpoint:], load_fn)
    return {}
