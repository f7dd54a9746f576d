"""Plain JSON Lines exports for consumers outside the data lake."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from apexwatch.storage.folder import Folder


@dataclass(frozen=True)
class Export:
    """A JSON Lines dataset at ``parent/name``, partitioned by the ``partition_by`` column."""

    parent: Folder
    name: str
    columns: str
    partition_by: str

    @property
    def path(self) -> str:
        return (self.parent / self.name).path

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the export with ``rows`` and return the stored rows.

        The new export is staged and renamed into place only once complete. The previous one is kept in
        ``<name>_earlier`` as an audit trail of what was published.
        """
        staging_dir, archive_dir = (
            f"{self.name}_earlier/{prefix}-{uuid.uuid4().hex}"
            for prefix in ("draft", "export")
        )
        rows.write.partitionBy(self.partition_by).json((self.parent / staging_dir).path)
        if self.parent.exists(self.name):
            self.parent.rename(self.name, archive_dir)
        self.parent.rename(staging_dir, self.name)
        return self.read()

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(self.columns)
        return (
            self.parent.spark.read.schema(schema).json(self.path).select(*schema.names)
        )
