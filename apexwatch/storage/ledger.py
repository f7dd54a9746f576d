"""Track every attempt by job and day, so that reruns and restarts are safe."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from typing import Literal

from apexwatch.storage.folder import Folder

log = logging.getLogger(__name__)

_MAX_ERROR_LENGTH = 500


@dataclass(frozen=True)
class JobResult:
    """The result of a successful job run. ``details`` holds plain JSON values."""

    output_rows: int
    documents_updated: int | None = None
    details: dict = field(default_factory=dict)


@dataclass(frozen=True)
class JobAttempt:
    """A single attempt for a job and day, numbered from 1, with its ``JobResult`` fields or error message.

    ``scope`` holds the run options, and ``inputs`` records the state of the input data.
    """

    job: str
    partition_date: date
    attempt: int
    status: Literal["running", "ok", "failed"]
    started_at: str
    completed_at: str | None = None
    output_rows: int | None = None
    documents_updated: int | None = None
    details: dict = field(default_factory=dict)
    error: str | None = None
    scope: dict = field(default_factory=dict)
    inputs: dict = field(default_factory=dict)


class JobLedger:
    """Job run history stored as JSON under ``job/day``. Each attempt writes one file on start and one on completion."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def attempts(self, job: str, day: date | None = None) -> list[JobAttempt]:
        """Return a job's attempts, oldest first. A killed attempt keeps the status ``running``."""
        latest_file_by_attempt = {
            path.rsplit("-", 1)[0]: path
            for path in self.folder.glob(f"{job}/{day or '*'}/*.json")
        }
        return list(map(self._read, latest_file_by_attempt.values()))

    def unfinished_days(self, job: str) -> list[date]:
        """Return the days whose latest attempt failed or is still running. These may be partially loaded."""
        return [
            day for day, succeeded in self._last_finished(job).items() if not succeeded
        ]

    def finished_days(self, job: str) -> list[date]:
        return [day for day, succeeded in self._last_finished(job).items() if succeeded]

    def last(self, job: str, day: date) -> JobAttempt | None:
        path = self.folder.last_match(f"{job}/{day}/*.json")
        return self._read(path) if path else None

    def run(
        self, job: str, day: date, job_fn: Callable[[], JobResult], **metadata: dict
    ) -> JobAttempt:
        """Run ``job_fn`` as a new attempt, with optional ``scope`` and ``inputs``. Errors are recorded and re-raised."""
        previous = self.last(job, day)
        attempt = self._record(
            JobAttempt(
                job,
                day,
                previous.attempt + 1 if previous else 1,
                "running",
                _utc_now_iso(),
                **metadata,
            )
        )
        try:
            result = job_fn()
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}"[:_MAX_ERROR_LENGTH]
            self._record(
                replace(
                    attempt,
                    status="failed",
                    completed_at=_utc_now_iso(),
                    error=error_message,
                )
            )
            raise
        return self._record(
            replace(attempt, status="ok", completed_at=_utc_now_iso(), **asdict(result))
        )

    def _last_finished(self, job: str) -> dict[date, bool]:
        """Return whether each day's latest attempt succeeded, using only the file names."""
        paths = self.folder.glob(f"{job}/*/*.json")
        return {
            date.fromisoformat(path.split("/")[1]): path.endswith("-ok.json")
            for path in paths
        }

    def _read(self, path: str) -> JobAttempt:
        entry = self.folder.read_json(path)
        return JobAttempt(
            **{**entry, "partition_date": date.fromisoformat(entry["partition_date"])}
        )

    def _record(self, attempt: JobAttempt) -> JobAttempt:
        status_suffix = "begun" if attempt.status == "running" else attempt.status
        path = f"{attempt.job}/{attempt.partition_date}/{attempt.attempt:06d}-{status_suffix}.json"
        self.folder.create_json(path, asdict(attempt))
        log.info(
            "%s for %s: attempt %d %s",
            attempt.job,
            attempt.partition_date,
            attempt.attempt,
            attempt.status,
        )
        return attempt


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")
