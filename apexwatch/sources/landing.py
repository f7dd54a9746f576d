"""Readers for the landing zone, where downloaders and resolvers write each feed's raw files."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch import schemas
from apexwatch.functions.times import DATE_PARTITION_COLUMNS
from apexwatch.operators.joins import broadcast_if_small
from apexwatch.operators.publications import window_start
from apexwatch.scratch import materialize
from apexwatch.storage.folder import Folder, parse_partition_values

# Split lines on line feeds only. Carriage returns are kept as data for each parser to handle.
_LINE_READ_OPTIONS = {"lineSep": "\n"}

# Spark's line reader strips a leading BOM (U+FEFF). Its multiline CSV reader preserves every byte when given a
# single-byte encoding and separator, quote, escape and comment characters outside that encoding.
_RAW_LINE_READ_OPTIONS = {
    **{"multiLine": "true", "encoding": "ISO-8859-1", **_LINE_READ_OPTIONS},
    **{"sep": "\u2400", "quote": "\u2401", "escape": "\u2402", "comment": "\u2403"},
}


class FeedPartition(NamedTuple):
    """The partition directory for one source and day. ``source`` is '' for single-source feeds."""

    source: str
    day: date
    path: str


@dataclass(frozen=True)
class DatePartitionedFeed:
    """A feed partitioned as ``key=value/.../year=/month=/day=``. The last of ``keys`` identifies the source."""

    folder: Folder
    keys: Sequence[str]
    date_column: str
    columns: str = "line STRING"
    file_format: str = "text"
    options: Mapping[str, str] = field(default_factory=dict)

    def publications(self, **filters: str) -> list[FeedPartition]:
        """List the available partitions from directory names alone, sorted by source and then by date."""
        pattern = "/".join(
            f"{name}={filters.get(name, '*')}"
            for name in (*self.keys, *DATE_PARTITION_COLUMNS)
        )
        partitions = []
        for path in self.folder.glob(pattern):
            values = parse_partition_values(path)
            day = date(*(int(values[name]) for name in DATE_PARTITION_COLUMNS))
            partitions.append(
                FeedPartition(values[self.keys[-1]] if self.keys else "", day, path)
            )
        return sorted(partitions)

    def on_day(self, day: date | None) -> list[FeedPartition]:
        return [partition for partition in self.publications() if partition.day == day]

    def marks(self, day: date, first: date, last: date, **filters: str) -> list[str]:
        """Return fingerprints that detect new partitions from ``first`` to ``last`` and size changes for ``day``."""
        return [
            f"{partition.path} {self.folder.size_of(partition.path) if partition.day == day else ''}"
            for partition in self.publications(**filters)
            if first <= partition.day <= last
        ]

    def read(self, partitions: Iterable[FeedPartition]) -> DataFrame:
        """Read the given partitions, deriving the key and date columns from their paths."""
        partition_schema = ", ".join(
            f"{name} STRING" for name in (*self.keys, *DATE_PARTITION_COLUMNS)
        )
        reader = self.folder.spark.read.format(self.file_format).options(**self.options)
        paths = [f"{self.folder.path}/{partition.path}" for partition in partitions]
        schema = f"{self.columns}, {partition_schema}"
        if paths:
            df = reader.schema(schema).load(paths, basePath=self.folder.path)
        else:
            df = self.folder.spark.createDataFrame([], schema)
        day = F.expr("make_date(int(year), int(month), int(day))")
        key_columns = {name: F.expr(f"coalesce({name}, '')") for name in self.keys}
        return df.withColumns({**key_columns, self.date_column: day}).drop(
            *DATE_PARTITION_COLUMNS
        )


@dataclass(frozen=True)
class StreamingFeed:
    """A streaming source directory that continuously receives Parquet files."""

    folder: Folder
    columns: str

    def marks(self, *days: date) -> list[str]:
        """Return a fingerprint that detects new files. ``days`` is ignored, as file dates are unknown until read."""
        return [str(self.folder.count_matches("[^._]*"))]

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the directory as a stream, oldest files first."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(self.columns)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.folder.path)


class LandingZone:
    """The raw feeds under a common root directory."""

    def __init__(self, root: Folder):
        self.dns = DatePartitionedFeed(
            root / "dns",
            ["basis", "source"],
            "data_date",
            schemas.DNS_FEED_FILE,
            "parquet",
        )
        self.lists = DatePartitionedFeed(
            root / "lists",
            ["tld"],
            "list_date",
            options={**_LINE_READ_OPTIONS, "compression": "gzip"},
        )
        self.zones = DatePartitionedFeed(
            root / "zones", ["tld"], "snapshot_date", options=_LINE_READ_OPTIONS
        )
        self.ranking = DatePartitionedFeed(
            root / "ranking", [], "observed_date", options=_LINE_READ_OPTIONS
        )
        self.delegations = DatePartitionedFeed(
            root / "delegations", ["registry"], "file_date", options=_LINE_READ_OPTIONS
        )
        self.whois = DatePartitionedFeed(
            root / "whois",
            ["registry"],
            "file_date",
            options={**_LINE_READ_OPTIONS, "compression": "bzip2"},
        )
        self.answers = DatePartitionedFeed(
            root / "answers",
            [],
            "observed_date",
            schemas.RESOLVER_ANSWERS_SCHEMA,
            "parquet",
        )
        self.ptr_answers = DatePartitionedFeed(
            root / "ptr_answers",
            [],
            "observed_date",
            schemas.PTR_ANSWERS_SCHEMA,
            "parquet",
        )
        self.certificates = StreamingFeed(
            root / "certificates", schemas.CT_CERTIFICATES_SCHEMA
        )
        self.leaves = StreamingFeed(root / "leaves", schemas.CT_LEAVES_SCHEMA)
        self.zone_messages = StreamingFeed(
            root / "zone_messages", schemas.ZONE_MESSAGES_SCHEMA
        )

    def read_measurements(self, partitions: Iterable[FeedPartition]) -> DataFrame:
        """Read raw DNS measurements, renaming the ``as`` column because it is a SQL keyword."""
        return self.dns.read(partitions).withColumnRenamed("as", "as_number")

    def read_list_lines(self, partitions: Iterable[FeedPartition]) -> DataFrame:
        """Read country list lines as binary, preserving the original bytes."""
        lines_df = replace(
            self.lists, file_format="csv", options=_RAW_LINE_READ_OPTIONS
        ).read(partitions)
        return lines_df.withColumn(
            "line", F.encode("line", _RAW_LINE_READ_OPTIONS["encoding"])
        )

    def read_zone_lines(self, partitions: Iterable[FeedPartition]) -> DataFrame:
        """Read zone file lines and add ``file``, ``file_id`` and ``line_no``.

        The text is materialized as Parquet first so that even a single gzipped zone is parsed in parallel. Lines
        are numbered within each file split, then offset by the row counts of the preceding splits.
        """
        lines_df = materialize(
            self.zones.read(partitions).selectExpr(
                "*",
                "_metadata.file_path AS file",
                "xxhash64(_metadata.file_path) AS file_id",
                "_metadata.file_block_start AS split",
                "monotonically_increasing_id() AS serial",
            )
        )
        split_stats_df = lines_df.groupBy("file_id", "split").agg(
            F.expr("max(serial) AS last_serial"), F.expr("count(*) AS size")
        )
        offsets_df = split_stats_df.selectExpr(
            "file_id",
            "split",
            "sum(size) OVER (PARTITION BY file_id ORDER BY split) - last_serial AS shift",
        )
        return lines_df.join(
            broadcast_if_small(offsets_df), ["file_id", "split"]
        ).selectExpr(
            "file",
            "file_id",
            "serial + shift AS line_no",
            "tld",
            "snapshot_date",
            "line",
        )


def get_latest_partitions(
    partitions: Iterable[FeedPartition], target_date: date, lookback_days: int
) -> dict[str, FeedPartition]:
    """Return each source's latest partition, if any, in the ``lookback_days`` window ending on ``target_date``."""
    start_date = window_start(target_date, lookback_days)
    return {
        partition.source: partition
        for partition in sorted(partitions)
        if start_date <= partition.day <= target_date
    }
