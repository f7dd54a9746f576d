"""Data locations shared by batch jobs, streams and investigation queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from apexwatch.operators.suffixes import SuffixList
from apexwatch.sources.landing import LandingZone
from apexwatch.sources.tables import read_table
from apexwatch.storage.folder import Folder
from apexwatch.storage.lake import DataLake


class Platform:
    """Provides access to the data ``lake``, the ``landing`` zone for raw feeds, and the ``lookups`` directory.

    The lookup tables are maintained manually: ``public_suffixes.parquet``, ``brand_terms.parquet``
    and ``domain_verdicts.parquet``. Each is loaded lazily, so only jobs that need it read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: str,
        landing: str,
        lookups: str,
        archive: str | None = None,
    ):
        self.spark = spark
        self.lake = DataLake(
            Folder(spark, lake), Folder(spark, archive) if archive else None
        )
        self.landing = LandingZone(Folder(spark, landing))
        self._lookups = lookups

    @cached_property
    def suffixes(self) -> SuffixList:
        return SuffixList(read_table(self.spark, self._lookups, "public_suffixes"))

    @cached_property
    def brand_terms(self) -> DataFrame:
        return read_table(self.spark, self._lookups, "brand_terms")

    @cached_property
    def verdicts(self) -> DataFrame:
        return read_table(self.spark, self._lookups, "domain_verdicts")
