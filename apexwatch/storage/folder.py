"""List directories and read and write small JSON files on any Hadoop-compatible file system."""

import copy
import json
import uuid
from typing import Self
from urllib.parse import unquote

from pyspark.sql import SparkSession

# The data compresses so well that a default row group would hold tens of millions of rows, too coarse to skip or split.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "250000"}

# For files that are only scanned in full, where dictionaries and statistics are not worth the write cost.
FULL_SCAN_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": "100000",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(
            self._hadoop_path(str(path))
        ).toString()

    def __truediv__(self, name: str) -> Self:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def temporary_child(self, prefix: str) -> Self:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        self._files.deleteOnExit(self._locate(name))
        return self / name

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._files.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        return sorted(
            map(self._relative, self._files.globStatus(self._locate(pattern)) or [])
        )

    def count_matches(self, pattern: str) -> int:
        return len(self._files.globStatus(self._locate(pattern)) or [])

    def last_match(self, pattern: str) -> str | None:
        """Return the last path matching ``pattern``. Hadoop sorts the matches, so only one is fetched from the JVM."""
        matches = self._files.globStatus(self._locate(pattern))
        return self._relative(matches[-1]) if matches else None

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically. Fails if another writer has already created it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(json.dumps(content, default=str).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse the Hive-style ``name=value`` partition values from a path."""
    pairs = (segment.split("=", 1) for segment in path.split("/") if "=" in segment)
    return {
        name: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, value in pairs
    }
