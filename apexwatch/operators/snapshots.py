"""Operators for snapshots (the names in one TLD on one day) and the corpus built from the latest snapshots."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apexwatch.functions.parsing import to_sql_literals
from apexwatch.operators import zones
from apexwatch.operators.documents import parse_listed_names, build_documents
from apexwatch.operators.joins import broadcast_if_small, skew_join
from apexwatch.operators.profiles import aggregate_profiles
from apexwatch.operators.suffixes import SuffixList
from apexwatch.operators.timelines import compute_presence_runs
from apexwatch.scratch import materialize

RETAINED_SNAPSHOTS = 7
SNAPSHOT_KEY = ["tld", "index_date", "feed"]

# In ascending order of precedence: when both feeds cover a TLD and day, only the more trusted zone feed is used.
FEEDS = ("list", "zone")

# Number of recent files per TLD to parse in the first pass when looking for two non-empty snapshots.
_RECENT_DAYS = 3


class Snapshot(NamedTuple):
    tld: str
    index_date: date
    feed: str


def group_snapshots_by_tld[S](snapshots: Iterable[S]) -> dict[str, list[S]]:
    """Group snapshots by TLD, latest first, keeping the highest-precedence feed for each day.

    Each item must have ``tld``, ``index_date`` and ``feed`` attributes.
    """
    by_tld = defaultdict(dict)
    for snapshot in sorted(
        snapshots, key=lambda s: (s.index_date, FEEDS.index(s.feed))
    ):
        by_tld[snapshot.tld][snapshot.index_date] = snapshot
    return {tld: list(reversed(by_day.values())) for tld, by_day in by_tld.items()}


def build_list_documents(listed_names: DataFrame) -> DataFrame:
    """Build one unenriched document per name from names already deduplicated by TLD and day."""
    return build_documents(_to_snapshot_rows(listed_names, "list"))


def build_zone_documents(rollup: DataFrame) -> DataFrame:
    """Build one document per TLD, day and apex from a zone rollup, including delegation data."""
    return build_documents(_to_snapshot_rows(rollup, "zone"))


def mark_new(
    documents: DataFrame, previous_names: DataFrame, tlds: Collection[str]
) -> DataFrame:
    """Set ``is_new`` on documents missing from the previous snapshot. ``tlds`` lists the TLDs that have one."""
    if not tlds:
        return documents
    known_names = (
        previous_names.select("fqdn", "tld").distinct().withColumn("known", F.lit(True))
    )
    is_new = F.expr(f"known IS NULL AND tld IN ({to_sql_literals(sorted(tlds))})")
    return (
        documents.join(known_names, ["fqdn", "tld"], "left")
        .withColumn("is_new", is_new)
        .drop("known")
    )


def compute_listing_periods(names: DataFrame) -> DataFrame:
    """Return the runs of consecutive TLD snapshots in which each name is present."""
    return compute_presence_runs(names, ["tld"], ["fqdn"], "index_date")


def diff_snapshots(names: DataFrame) -> DataFrame:
    """Return the names added and removed between consecutive snapshots of each TLD."""
    boundaries = compute_listing_periods(names).selectExpr(
        "tld",
        "fqdn",
        """stack(2, 'added', run_start, day_before, 'removed', day_after, run_end)
           AS (change, index_date, previous_date)""",
    )
    changes = boundaries.dropna(subset=["index_date", "previous_date"])
    return changes.select("tld", "index_date", "fqdn", "change", "previous_date")


def find_returned_domains(documents: DataFrame) -> DataFrame:
    """Find each reappearance of a name in its TLD, with the nameserver operator before and after the gap.

    An expired domain keeps its links and reputation, so one that reappears under a new operator is suspicious.
    List feeds have no operator data. ``operator_changed`` is null if either operator is unknown.
    """
    operators = materialize(documents.select("fqdn", "tld", "index_date", "ns_apex"))
    run_window = Window.partitionBy("fqdn", "tld").orderBy("run_start")
    reappearances = (
        compute_listing_periods(operators)
        .select(
            "fqdn",
            "tld",
            F.lag("run_end").over(run_window).alias("last_listed"),
            F.lag("day_after").over(run_window).alias("removed_on"),
            F.expr("run_start AS returned_on"),
        )
        .filter("removed_on IS NOT NULL")
    )
    operators_before = operators.toDF("fqdn", "tld", "last_listed", "operator_before")
    operators_after = operators.toDF("fqdn", "tld", "returned_on", "operator_after")
    return (
        reappearances.join(operators_before, ["fqdn", "tld", "last_listed"])
        .join(operators_after, ["fqdn", "tld", "returned_on"])
        .selectExpr(
            "tld",
            "fqdn",
            "removed_on",
            "returned_on",
            "datediff(returned_on, removed_on) AS days_absent",
            "operator_before",
            "operator_after",
            "nullif(operator_before, '') != nullif(operator_after, '') AS operator_changed",
        )
    )


class SnapshotFeeds:
    """Derives snapshots from raw list and zone lines, for jobs with no stored corpus to start from.

    A day with no names does not count as a snapshot. Only TLD and date metadata is collected to the driver.
    """

    def __init__(
        self, list_lines: DataFrame, zone_lines: DataFrame, suffixes: SuffixList
    ):
        self._list_days = list_lines.selectExpr("tld", "list_date AS index_date")
        self._zone_days = zone_lines.selectExpr("tld", "snapshot_date AS index_date")
        self._listed = _to_snapshot_rows(parse_listed_names(list_lines), "list")
        self._delegated = _to_snapshot_rows(
            zones.filter_delegation_records(zones.parse_records(zone_lines, suffixes)),
            "zone",
        )
        self._names = self._listed.unionByName(
            self._delegated.select(*self._listed.columns)
        )

    def names(self) -> DataFrame:
        """Return ``tld``, ``fqdn``, ``index_date`` and ``feed`` for all snapshots, without deduplication."""
        return self._lists_that_count().unionByName(
            self._delegated.select(*self._listed.columns)
        )

    def documents(self) -> DataFrame:
        """Return the documents for all snapshots, with none marked as new."""
        return _build_documents(self._lists_that_count(), self._delegated)

    def current_corpus(
        self, as_of: date, baseline: tuple[DataFrame, Collection[str]] | None = None
    ) -> DataFrame:
        """Return the documents in each TLD's latest snapshot as of a date. Only zone documents can be marked new.

        ``baseline`` holds the documents and TLDs that were current before this input. A zone's first snapshot
        in the input is compared against it.
        """
        last_two = self._last_two(as_of).values()
        is_latest = _snapshot_partition_filter(snapshots[0] for snapshots in last_two)
        previous = [
            snapshot
            for latest, *older in last_two
            for snapshot in older
            if latest.feed == "zone"
        ]
        documents = _build_documents(
            self._listed.filter(is_latest), self._delegated.filter(is_latest)
        )
        names = self._names.filter(_snapshot_partition_filter(previous)).select(
            "tld", "fqdn"
        )
        tlds = {s.tld for s in previous}
        if baseline:
            zone_tlds = {
                snapshots[0].tld
                for snapshots in last_two
                if snapshots[0].feed == "zone"
            }
            baseline_tlds = zone_tlds.intersection(baseline[1]) - tlds
            names = names.union(
                baseline[0]
                .select("tld", "fqdn")
                .filter(F.col("tld").isin(sorted(baseline_tlds)))
            )
            tlds |= baseline_tlds
        return mark_new(documents, names, tlds)

    def current_names(self, as_of: date) -> DataFrame:
        """Return the names in the current corpus, for jobs that do not need delegation data."""
        is_latest = _snapshot_partition_filter(
            snapshots[0] for snapshots in self._last_two(as_of).values()
        )
        return self._names.filter(is_latest).distinct()

    def _last_two(self, as_of: date) -> dict[str, list[Snapshot]]:
        """Return each TLD's two latest snapshots. Older files are parsed only if recent ones yield fewer than two."""
        in_range = F.col("index_date") <= as_of
        latest_days = F.expr(
            f"slice(sort_array(collect_set(index_date), false), 1, {_RECENT_DAYS + 1})"
        )
        days_by_tld = dict(
            self._list_days.union(self._zone_days)
            .filter(in_range)
            .groupBy("tld")
            .agg(latest_days)
            .collect()
        )
        recent = [
            Snapshot(tld, day, feed)
            for tld, days in days_by_tld.items()
            for day in days[:_RECENT_DAYS]
            for feed in FEEDS
        ]
        last_two = self._last_two_among(_snapshot_partition_filter(recent))
        rescan_tlds = [
            tld
            for tld, days in days_by_tld.items()
            if len(days) > _RECENT_DAYS and len(last_two.get(tld, [])) < 2
        ]
        if rescan_tlds:
            last_two |= self._last_two_among(F.col("tld").isin(rescan_tlds) & in_range)
        return last_two

    def _last_two_among(self, predicate: Column) -> dict[str, list[Snapshot]]:
        rows = self._names.filter(predicate).select(*SNAPSHOT_KEY).distinct().collect()
        return {
            tld: snapshots[:2]
            for tld, snapshots in group_snapshots_by_tld(
                Snapshot(*row) for row in rows
            ).items()
        }

    def _lists_that_count(self) -> DataFrame:
        listed_tlds = [
            tld for [tld] in self._list_days.select("tld").distinct().collect()
        ]
        zone_days = (
            self._delegated.filter(F.col("tld").isin(listed_tlds))
            .select("tld", "index_date")
            .distinct()
        )
        return skew_join(
            self._listed,
            broadcast_if_small(zone_days),
            ["tld", "index_date"],
            "left_anti",
        )


def _to_snapshot_rows(df: DataFrame, feed: str) -> DataFrame:
    return df.withColumnsRenamed(
        {"apex": "fqdn", "snapshot_date": "index_date"}
    ).withColumn("feed", F.lit(feed))


def _build_documents(listed_names: DataFrame, delegations: DataFrame) -> DataFrame:
    rollup = aggregate_profiles(delegations, ["fqdn", *SNAPSHOT_KEY])
    return build_documents(
        rollup.unionByName(listed_names.distinct(), allowMissingColumns=True)
    )


def _snapshot_partition_filter(snapshots: Iterable[Snapshot]) -> Column:
    """Build a predicate for the given snapshots that allows partition pruning by TLD and day."""
    tlds = defaultdict(list)
    for snapshot in sorted(snapshots):
        tlds[snapshot.feed, snapshot.index_date].append(snapshot.tld)
    predicates = [
        f"(feed = '{feed}' AND index_date = DATE '{day}' AND tld IN ({to_sql_literals(day_tlds)}))"
        for (feed, day), day_tlds in tlds.items()
    ]
    return F.expr(" OR ".join(predicates) or "false")
