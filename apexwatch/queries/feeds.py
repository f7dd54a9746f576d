"""Access to the archived feeds in a directory and the derived datasets shared across queries."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from apexwatch.environment import Platform
from apexwatch.operators import (
    certificates,
    documents,
    lookups,
    profiles,
    rankings,
    registries,
    zone_events,
    zones,
)
from apexwatch.operators.common import filter_snapshot
from apexwatch.operators.profiles import PROFILE_TYPES
from apexwatch.operators.records import RECORD_TYPES, normalize_measurements
from apexwatch.operators.snapshots import SnapshotFeeds
from apexwatch.operators.suffixes import SuffixList
from apexwatch.scratch import new_scratch_path
from apexwatch.sources import replay
from apexwatch.sources.tables import read_table

# Default reporting date for queries.
REPORT_DAY = date(2026, 5, 29)


class Feeds:
    """Shared datasets, each exposed as a lazy DataFrame over its full feed tables."""

    def __init__(self, spark: SparkSession, data_dir: str, day: date = REPORT_DAY):
        self.spark = spark
        self.data_dir = data_dir
        self.day = day

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def platform(self) -> Platform:
        """A scratch platform with an initially empty lake and landing directory."""
        root = new_scratch_path(self.spark, "platform")
        return Platform(self.spark, f"{root}/lake", f"{root}/landing", self.data_dir)

    def landed(self, *table_names: str) -> Platform:
        """Replay the given tables into the landing directory and return the platform."""
        replay.land_tables(
            self.spark, self.data_dir, self.platform.landing, table_names
        )
        return self.platform

    @property
    def suffixes(self) -> SuffixList:
        return self.platform.suffixes

    def records(self, record_types: Sequence[str] = RECORD_TYPES) -> DataFrame:
        """Return the DNS history. Restricting ``record_types`` prunes unused value columns from the scan."""
        return normalize_measurements(
            self.table("dns_measurements"), self.suffixes, record_types
        )

    @cached_property
    def profiles_of_day(self) -> DataFrame:
        return profiles.build_daily_profiles(
            filter_snapshot(self.records(PROFILE_TYPES), observed_date=self.day)
        )

    @cached_property
    def zone_records(self) -> DataFrame:
        return zones.parse_records(self.table("zone_lines"), self.suffixes)

    @cached_property
    def snapshots(self) -> SnapshotFeeds:
        return SnapshotFeeds(
            self.table("apex_list_lines"), self.table("zone_lines"), self.suffixes
        )

    @cached_property
    def corpus(self) -> DataFrame:
        """Documents from each TLD's latest snapshot as of ``day``, before enrichment."""
        return self.snapshots.current_corpus(self.day)

    @cached_property
    def corpus_names(self) -> DataFrame:
        """Corpus domain names and their lexical features, without the other document fields."""
        return documents.with_name_features(self.snapshots.current_names(self.day))

    def enriched(self, corpus: DataFrame) -> DataFrame:
        """Enrich ``corpus`` with the toplist and zonefile DNS profiles for ``day``."""
        return documents.enrich_from_records(
            corpus, self.records(PROFILE_TYPES), self.day
        )

    @cached_property
    def enriched_corpus(self) -> DataFrame:
        return self.enriched(self.corpus)

    @cached_property
    def ranking(self) -> DataFrame:
        return rankings.parse_ranking(self.table("ranking_lines"), self.suffixes)

    @cached_property
    def answers(self) -> DataFrame:
        """Valid forward DNS answers, before retries are deduplicated."""
        return lookups.clean_answers(self.table("resolver_answers"), self.suffixes)

    @cached_property
    def reverse_dns(self) -> DataFrame:
        return lookups.newest_ptr_answers(
            lookups.clean_ptr_answers(self.table("ptr_answers"), self.suffixes)
        )

    @cached_property
    def certified_names(self) -> DataFrame:
        """Like ``observations`` without deduplication, avoiding a shuffle when redeliveries cannot affect results."""
        return certificates.certified_names(
            self.table("ct_certificates"), self.suffixes
        )

    @cached_property
    def observations(self) -> DataFrame:
        """One row per DNS name in each distinct CT log entry."""
        return certificates.extract_observations(
            self.table("ct_certificates"), self.suffixes
        )

    @cached_property
    def certified(self) -> DataFrame:
        """Certificate aggregates per apex across all dates."""
        values = certificates.merge_certified_values(
            certificates.certified_values(self.observations)
        )
        return certificates.document_aggregates(values)

    @cached_property
    def zone_events(self) -> DataFrame:
        valid_events = zone_events.get_valid_events(
            zone_events.parse_messages(self.table("zone_events"))
        )
        return self.suffixes.with_apex(
            zone_events.deduplicate_events(valid_events), "name"
        )

    @cached_property
    def delegation_lines(self) -> DataFrame:
        return filter_snapshot(self.table("registry_lines"), feed="delegated")

    @cached_property
    def delegated_blocks(self) -> DataFrame:
        return registries.newest_blocks(
            registries.delegated_blocks(self.delegation_lines)
        )

    @cached_property
    def whois_blocks(self) -> DataFrame:
        whois_df = registries.parse_whois(
            filter_snapshot(self.table("registry_lines"), feed="whois")
        )
        return registries.newest_blocks(registries.whois_blocks(whois_df))


def flatten_arrays(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), converting arrays to comma-separated strings."""
    schema = df.schema
    return df.selectExpr(
        *(
            (
                f"array_join({name}, ',') AS {name}"
                if isinstance(schema[name].dataType, ArrayType)
                else name
            )
            for name in columns or schema.names
        )
    )
