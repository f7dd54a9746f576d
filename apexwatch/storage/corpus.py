"""Corpus storage: snapshots of domain documents, partitioned by TLD and day."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame

from apexwatch import schemas
from apexwatch.functions.names import last_label
from apexwatch.operators.common import filter_snapshot
from apexwatch.operators.documents import enrich_from_profiles
from apexwatch.operators.snapshots import (
    SNAPSHOT_KEY,
    RETAINED_SNAPSHOTS,
    group_snapshots_by_tld,
)
from apexwatch.scratch import materialize, release
from apexwatch.storage.folder import Folder
from apexwatch.storage.table import TablePartition, Table


class Corpus:
    """A document store that exposes the latest complete snapshot of each TLD, regardless of publish order.

    If a list and a zone file cover the same TLD and day, the zone snapshot takes precedence.
    """

    def __init__(self, folder: Folder):
        self.table = Table(folder, schemas.DOCUMENTS_SCHEMA, SNAPSHOT_KEY, ["fqdn"])

    def publish(self, documents: DataFrame) -> DataFrame:
        """Write full snapshots, commit them atomically, and return the stored documents."""
        return self.table.replace(documents)

    def snapshots(self) -> dict[str, list[TablePartition]]:
        """Return each TLD's snapshots, newest first."""
        return group_snapshots_by_tld(self.table.pieces())

    def all_snapshots(self) -> DataFrame:
        """Read the documents of all retained snapshots."""
        return self.table.read_pieces(
            [
                snapshot
                for snapshots in self.snapshots().values()
                for snapshot in snapshots
            ]
        )

    def newest(
        self, tlds: Collection[str] | None = None, as_of: date = date.max
    ) -> list[TablePartition]:
        """Return the latest snapshot per TLD on or before ``as_of``, optionally limited to ``tlds``."""
        candidates = (
            [snapshot for snapshot in snapshots if snapshot.index_date <= as_of]
            for tld, snapshots in self.snapshots().items()
            if tlds is None or tld in tlds
        )
        return [snapshots[0] for snapshots in candidates if snapshots]

    def current(
        self, tlds: Collection[str] | None = None, as_of: date = date.max
    ) -> DataFrame:
        """Read the documents of the snapshots selected by ``newest``."""
        return self.table.read_pieces(self.newest(tlds, as_of))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        tlds: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the current documents with the result of ``transform``. Each stays in its original snapshot."""
        return self.table.replace(transform(self.current(tlds)))

    def enrich(self, profiles: DataFrame, day: date, basis: str) -> int:
        """Apply the profiles for ``day`` and ``basis`` in a single join, and return the number of enriched documents.

        Only the TLDs that have a profile are read and rewritten.
        """
        profiles = materialize(profiles)
        tlds = {
            tld for [tld] in profiles.select(last_label("apex")).distinct().collect()
        }
        enriched_df = self.rewrite(
            lambda documents: enrich_from_profiles(documents, profiles, day, basis),
            tlds,
        )
        release(profiles)
        return filter_snapshot(enriched_df, enriched_on=day, basis=basis).count()

    def prune(self, retain_last: int = RETAINED_SNAPSHOTS) -> list[TablePartition]:
        """Drop all but the latest ``retain_last`` snapshots of each TLD, and return the dropped ones."""
        if retain_last < 1:
            raise ValueError("at least one snapshot must be kept")
        cutoff_by_tld = {
            tld: snapshots[:retain_last][-1].index_date
            for tld, snapshots in self.snapshots().items()
        }
        return self.table.drop(
            lambda snapshot: snapshot.index_date < cutoff_by_tld[snapshot.tld]
        )
