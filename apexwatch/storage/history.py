"""DNS history, stored in two sort orders to support lookups by apex and by response."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from apexwatch import schemas
from apexwatch.operators.records import RETENTION_DAYS, get_retention_cutoff
from apexwatch.scratch import materialize, release
from apexwatch.session import run_concurrently
from apexwatch.storage.folder import FULL_SCAN_PARQUET_OPTIONS, Folder
from apexwatch.storage.table import (
    TablePartition,
    PartitionFilter,
    Table,
    nothing,
    build_partition_filter,
)

_PARTITION_COLUMNS = ("observed_date", "source")


class DnsHistory:
    """DNS record tables: ``by_apex`` for domain-to-host lookups and ``by_response`` for host-to-domain lookups."""

    def __init__(self, folder: Folder):
        self.by_apex = Table(
            folder / "by_apex",
            schemas.DNS_RECORDS_SCHEMA,
            _PARTITION_COLUMNS,
            ["apex", "query_type", "response"],
            "ordered",
        )
        self.by_response = Table(
            folder / "by_response",
            schemas.DNS_RECORDS_SCHEMA,
            _PARTITION_COLUMNS,
            ["response", "query_type", "apex"],
            "ordered",
        )

    def backfill(
        self, records: DataFrame, overwrite_filter: PartitionFilter = nothing
    ) -> DataFrame:
        """Overwrite the (day, source) partitions present in ``records`` in both tables, and return the stored records."""
        # Each table samples its input before sorting, so without materializing, the records would be computed four times.
        staged_df = materialize(records, FULL_SCAN_PARQUET_OPTIONS)
        writes = (
            partial(table.replace, staged_df, overwrite_filter)
            for table in (self.by_apex, self.by_response)
        )
        stored_df, _ = run_concurrently(records.sparkSession, *writes)
        release(staged_df)
        return stored_df

    def reload(self, records: DataFrame, day: date, sources: Collection[str]) -> None:
        """Overwrite the partitions for ``day`` and ``sources``, clearing any source that has no records."""
        self.backfill(
            records, build_partition_filter(observed_date=[day], source=sources)
        )

    def on_day(self, day: date) -> DataFrame:
        return self.by_apex.read(build_partition_filter(observed_date=[day]))

    def expire(
        self, as_of: date, retention_days: int = RETENTION_DAYS
    ) -> list[TablePartition]:
        """Drop and return the partitions outside the retention period."""
        cutoff_date = get_retention_cutoff(as_of, retention_days)
        self.by_response.drop(lambda partition: partition.observed_date < cutoff_date)
        return self.by_apex.drop(
            lambda partition: partition.observed_date < cutoff_date
        )
