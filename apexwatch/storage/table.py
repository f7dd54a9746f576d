"""A partitioned Parquet table with atomic commits.

Spark writes every change to a new directory. A small manifest then lists the partition directories
(``pieces``) that make up the table. Unlike with a plain Parquet overwrite, readers never see a partial
write, a table can be overwritten from its own data, and an empty reload clears its partition.
To use a table format such as Delta Lake or Iceberg, replace this module.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from types import SimpleNamespace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructType

from apexwatch.storage.folder import PARQUET_OPTIONS, Folder, parse_partition_values
from apexwatch.storage.ranges import repartition_by_range

# Manifests are sharded into directories of this size, so that finding the latest does not require a full listing.
_MANIFESTS_PER_FOLDER = 1000


class TablePartition(SimpleNamespace):
    """A partition directory from a single write, with its ``path``, ``load`` and one attribute per partition column."""


PartitionFilter = Callable[[TablePartition], bool]


def everything(_: TablePartition) -> bool:
    return True


def nothing(_: TablePartition) -> bool:
    return False


def build_partition_filter(**allowed: Collection) -> PartitionFilter:
    """Build a predicate matching partitions whose named attributes each have one of the allowed values."""
    return lambda partition: all(
        getattr(partition, name) in values for name, values in allowed.items()
    )


@dataclass
class Table:
    """A manifest-based table that supports concurrent readers and a single writer.

    ``spread`` sets the write distribution mode. ``balanced`` groups rows by partition and splits
    large partitions, ``ordered`` gives each file its own range of ``sort_by``, and ``as_read`` skips the
    shuffle for input that is already grouped by partition.
    """

    folder: Folder
    columns: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    spread: Literal["balanced", "ordered", "as_read"] = "balanced"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def pieces(self, scope: PartitionFilter = everything) -> list[TablePartition]:
        """List the partitions in the current manifest that match ``scope``. No data files are read."""
        return list(filter(scope, self._manifest()[1]))

    def partition_of(self, partition: TablePartition) -> tuple:
        return tuple(getattr(partition, name) for name in self.partition_by)

    def read(self, scope: PartitionFilter = everything) -> DataFrame:
        """Read a snapshot of the partitions matching ``scope``. Later commits do not affect the result."""
        return self.read_pieces(self.pieces(scope))

    def read_pieces(self, partitions: Collection[TablePartition]) -> DataFrame:
        """Read the rows of previously listed partitions."""
        spark = self.folder.spark
        column_names = self.schema.names
        if not partitions:
            return self.conformed(
                spark.range(1).selectExpr(*(f"NULL `{name}`" for name in column_names))
            ).limit(0)
        reader = spark.read.schema(f"{self.columns}, write STRING").option(
            "basePath", self.folder.path
        )
        rows = reader.parquet(
            *(f"{self.folder.path}/{partition.path}" for partition in partitions)
        )
        # Spark reads an empty partition value back as null.
        empty_string_columns = {
            name
            for partition in partitions
            for name in self.partition_by
            if getattr(partition, name) == ""
        }
        select_exprs = (
            (
                f"coalesce(`{name}`, '') `{name}`"
                if name in empty_string_columns
                else f"`{name}`"
            )
            for name in column_names
        )
        return rows.selectExpr(*select_exprs)

    def replace(self, rows: DataFrame, scope: PartitionFilter = nothing) -> DataFrame:
        """Overwrite the partitions present in ``rows``, drop any others matching ``scope``, and return the stored rows."""
        version, existing = self._manifest()
        written = self._write(rows)
        overwritten_keys = set(map(self.partition_of, written))
        retained = [
            partition
            for partition in existing
            if not scope(partition)
            and self.partition_of(partition) not in overwritten_keys
        ]
        self._commit(version + 1, retained + written)
        return self.read_pieces(written)

    def append(
        self, rows: DataFrame, load: str = "", instead_of: PartitionFilter = nothing
    ) -> DataFrame:
        """Append ``rows``, drop any existing partitions matching ``instead_of``, and return the stored rows.

        Rows written earlier under the same ``load`` name are replaced, which makes named loads idempotent.
        """
        version, existing = self._manifest()
        written = self._write(rows, load)
        retained = [
            partition
            for partition in existing
            if not instead_of(partition) and not (load and partition.load == load)
        ]
        self._commit(version + 1, retained + written)
        return self.read_pieces(written)

    def drop(self, scope: PartitionFilter) -> list[TablePartition]:
        """Remove the partitions matching ``scope`` from the manifest and return them."""
        version, existing = self._manifest()
        dropped = list(filter(scope, existing))
        if dropped:
            self._commit(
                version + 1,
                [partition for partition in existing if not scope(partition)],
            )
        return dropped

    def retired_paths(self) -> list[str]:
        """List unreferenced directories and old manifests. These are safe to delete while no job or reader is running."""
        active_paths = {partition.path for partition in self.pieces()}
        unreferenced_paths = [
            path for path in self._folders_of("*") if path not in active_paths
        ]
        return [
            f"{self.folder.path}/{path}"
            for path in unreferenced_paths
            + self.folder.glob("_manifests/*/*.json")[:-1]
        ]

    def conformed(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of ``rows`` to match the table schema."""
        casts = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) `{field.name}`"
            for field in self.schema
        )
        return rows.selectExpr(*casts)

    def _write(self, rows: DataFrame, load: str = "") -> list[TablePartition]:
        rows = self.conformed(rows)
        sort_columns = [*self.partition_by, *self.sort_by]
        if self.spread == "ordered":
            rows = repartition_by_range(rows, sort_columns)
        elif self.spread == "balanced":
            rows = rows.hint("rebalance", *self.partition_by)
        if sort_columns:
            rows = rows.sortWithinPartitions(*sort_columns)
        write_id = f"{uuid.uuid4().hex}-{load}".removesuffix("-")
        writer = rows.write.options(**PARQUET_OPTIONS).partitionBy(*self.partition_by)
        writer.parquet(f"{self.folder.path}/write={write_id}", compression="zstd")
        return list(map(self._piece, self._folders_of(write_id)))

    def _folders_of(self, write_id: str) -> list[str]:
        return self.folder.glob(
            "/".join(
                [f"write={write_id}", *(f"{name}=*" for name in self.partition_by)]
            )
        )

    def _piece(self, path: str) -> TablePartition:
        raw_values = parse_partition_values(path)
        typed_values = {
            name: (
                date.fromisoformat(raw_values[name])
                if self.schema[name].dataType == DateType()
                else raw_values[name]
            )
            for name in self.partition_by
        }
        return TablePartition(
            path=path, load=raw_values["write"].partition("-")[2], **typed_values
        )

    def _manifest(self) -> tuple[int, list[TablePartition]]:
        for manifest_dir in reversed(self.folder.glob("_manifests/*")):
            if manifest_path := self.folder.last_match(f"{manifest_dir}/*.json"):
                manifest = self.folder.read_json(manifest_path)
                return manifest["version"], list(map(self._piece, manifest["pieces"]))
        return 0, []

    def _commit(self, version: int, partitions: list[TablePartition]) -> None:
        manifest_path = (
            f"_manifests/{version // _MANIFESTS_PER_FOLDER:09d}/{version:012d}.json"
        )
        self.folder.create_json(
            manifest_path,
            {
                "version": version,
                "pieces": [partition.path for partition in partitions],
            },
        )
