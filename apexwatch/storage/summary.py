"""Incremental aggregates whose update cost depends only on the size of the new data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from apexwatch.storage.table import PartitionFilter, Table, everything


@dataclass(frozen=True)
class IncrementalAggregate:
    """A table of partial aggregates, ``partials``, and a ``reduce`` function that must accept its own output.

    Each load aggregates and appends its own rows. Partials are merged on read and compacted by the ``fold_tables`` job.
    """

    partials: Table
    reduce: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, load: str = "") -> None:
        """Aggregate and append ``rows``, replacing any earlier ``load`` of the same name. No existing data is read."""
        self.partials.append(self.reduce(self.partials.conformed(rows)), load)

    def read(self, scope: PartitionFilter = everything) -> DataFrame:
        """Return one row per key, skipping the merge if every partition has a single partial aggregate."""
        partitions = self.partials.pieces(scope)
        rows = self.partials.read_pieces(partitions)
        is_compacted = len(set(map(self.partials.partition_of, partitions))) == len(
            partitions
        )
        return rows if is_compacted else self.partials.conformed(self.reduce(rows))
