"""Tiered storage for certificate observations: a hot table for recent days and an archive for older ones."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch import schemas
from apexwatch.functions.times import DATE_PARTITION_COLUMNS, date_partition_columns
from apexwatch.operators.certificates import ENTRY_KEY
from apexwatch.operators.joins import build_range_filter, filter_new_keys
from apexwatch.storage.folder import Folder
from apexwatch.storage.table import TablePartition, Table, build_partition_filter


class CertificateLog:
    """Hot and archive tiers, deduplicated on read since late data or an interrupted move can leave a day in both."""

    def __init__(self, root: Folder, archive_root: Folder):
        archive_schema = (
            f"{schemas.CT_OBSERVATIONS_SCHEMA}, year STRING, month STRING, day STRING"
        )
        self.hot = Table(
            root / "ct_observations",
            schemas.CT_OBSERVATIONS_SCHEMA,
            ["observed_date"],
            ["apex", "fqdn"],
        )
        self.archive = Table(
            archive_root / "ct_archive",
            archive_schema,
            DATE_PARTITION_COLUMNS,
            ["apex", "fqdn"],
        )
        self.keys = Table(
            root / "ct_entry_keys",
            schemas.CT_ENTRY_KEYS_SCHEMA,
            sort_by=ENTRY_KEY,
            spread="as_read",
        )

    def store(self, observations: DataFrame, load: str = "") -> DataFrame:
        """Append the observations of new entries, record their keys for deduplication, and return the stored rows."""
        stored_df = self.hot.append(observations, load)
        self.keys.append(stored_df.select(*ENTRY_KEY).distinct(), load)
        return stored_df

    def unseen(self, entries: DataFrame, load: str) -> DataFrame:
        """Return the entries not stored by any other load, reading only the keys within their index ranges."""
        if not (
            other_load_partitions := self.keys.pieces(lambda piece: piece.load != load)
        ):
            return entries
        existing_keys = self.keys.read_pieces(other_load_partitions).filter(
            build_range_filter(entries, "cert_index", gap=1 << 16)
        )
        return filter_new_keys(entries, existing_keys, ENTRY_KEY)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the union of both tiers, with a ``tier`` column identifying where each row was read from."""
        # List the hot table first, so that a concurrently archived day is listed twice rather than missed.
        hot_partitions = self.hot.pieces(
            lambda piece: days is None or piece.observed_date in days
        )
        archive_partitions = self.archive.pieces(
            lambda piece: days is None or _get_archive_date(piece) in days
        )
        hot_df = self._not_archived(hot_partitions, archive_partitions).withColumn(
            "tier", F.lit("hot")
        )
        if not archive_partitions:
            return hot_df
        archive_df = self.archive.read_pieces(archive_partitions).drop(
            *DATE_PARTITION_COLUMNS
        )
        return hot_df.unionByName(archive_df.withColumn("tier", F.lit("archive")))

    def archive_before(self, cutoff_date: date) -> list[date]:
        """Archive and return the days before ``cutoff_date``. Hot partitions are dropped only after the copy completes."""
        expired_partitions = self.hot.pieces(
            lambda piece: piece.observed_date < cutoff_date
        )
        if expired_partitions:
            unarchived_df = self._not_archived(
                expired_partitions, self.archive.pieces()
            )
            self.archive.append(
                unarchived_df.withColumns(date_partition_columns("observed_date"))
            )
            self.hot.drop(
                build_partition_filter(
                    path={piece.path for piece in expired_partitions}
                )
            )
        return sorted({piece.observed_date for piece in expired_partitions})

    def _not_archived(
        self,
        hot_partitions: list[TablePartition],
        archive_partitions: list[TablePartition],
    ) -> DataFrame:
        overlap_dates = {piece.observed_date for piece in hot_partitions} & set(
            map(_get_archive_date, archive_partitions)
        )
        hot_only_df = self.hot.read_pieces(
            [
                piece
                for piece in hot_partitions
                if piece.observed_date not in overlap_dates
            ]
        )
        if not overlap_dates:
            return hot_only_df
        hot_overlap_df = self.hot.read_pieces(
            [piece for piece in hot_partitions if piece.observed_date in overlap_dates]
        )
        archive_overlap_df = self.archive.read_pieces(
            [
                piece
                for piece in archive_partitions
                if _get_archive_date(piece) in overlap_dates
            ]
        )
        return hot_only_df.unionByName(
            filter_new_keys(hot_overlap_df, archive_overlap_df, ENTRY_KEY)
        )


def _get_archive_date(piece: TablePartition) -> date:
    return date(int(piece.year), int(piece.month), int(piece.day))
