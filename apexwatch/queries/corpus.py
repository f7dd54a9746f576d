"""Queries that build, enrich, search and report on the corpus of domain documents."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apexwatch.operators import (
    certificates,
    corpus_reports,
    documents,
    profiles,
    records,
    search,
    snapshots,
    zone_events,
)
from apexwatch.operators.common import filter_snapshot
from apexwatch.operators.documents import NAME_FEATURES
from apexwatch.operators.profiles import PROFILE_FIELDS
from apexwatch.plans import corpus_builds, corpus_upkeep
from apexwatch.queries.feeds import REPORT_DAY, Feeds, flatten_arrays
from apexwatch.session import run_concurrently

SAVED_FILTERS = {
    "resolved": search.Filter(terms={"tld": "xa"}, exists=["a_records"]),
    "parked": search.Filter(
        terms={"nameservers": "ns1.parkvelo.example", "has_dnssec": False}
    ),
}
SAVED_SEARCHES = ("zorvelbank", "login", "studio")


def domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexical features for every domain that has appeared on a ccTLD list.

    Length, digits, hyphens and vowels are the cheapest indicators of generated or deceptive names.
    """
    names_df = documents.parse_listed_names(
        Feeds(spark, data_dir).table("apex_list_lines")
    )
    return documents.with_name_features(
        names_df.selectExpr("tld", "apex AS fqdn").distinct()
    )


def cctld_corpus_weekly_build(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the weekly ccTLD list job on gzip files and return the published documents."""
    platform = Feeds(spark, data_dir).landed("apex_list_lines")
    corpus_builds.build_list_corpus(platform, day)
    defaulted_cols = (
        "ns_apex",
        "has_dnssec",
        "ns_ttl",
        "record_count",
        "risk_score",
        "risk_band",
        "is_new",
    )
    return flatten_arrays(
        platform.lake.corpus.current(),
        "tld",
        "fqdn",
        *NAME_FEATURES,
        *defaulted_cols,
        "snapshot_date"
    )


def enrich_domains(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Merge the DNS profiles for ``day`` into the corpus and return the published documents.

    A profile overwrites a document's DNS fields, even with empty values, and never inserts a new document.
    """
    feeds = Feeds(spark, data_dir, day)
    corpus = feeds.platform.lake.corpus.publish(feeds.enriched_corpus)
    return flatten_arrays(
        corpus, "tld", "fqdn", "index_date", "is_new", *PROFILE_FIELDS, "snapshot_date"
    )


def enrichment_coverage(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count the profiles for ``day`` that match a document, per basis and TLD.

    Many skipped profiles mean that the TLD's list or zone is stale or missing.
    """
    feeds = Feeds(spark, data_dir, day)
    return documents.enrichment_coverage(
        feeds.profiles_of_day, feeds.corpus_names, ["basis"]
    )


def capped_enrichment(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY, cap: int | None = 100
) -> DataFrame:
    """Return the zone-based profiles that a capped run would apply, flagging those that match a document.

    ``cap`` selects a deterministic subset of domains for testing changes. Zero or None disables the limit.
    """
    feeds = Feeds(spark, data_dir, day)
    capped_df = profiles.limit_profiles(
        filter_snapshot(feeds.profiles_of_day, basis="zonefile"), cap
    )
    return documents.with_document_flag(
        capped_df.select("apex", "record_count"), feeds.corpus_names
    )


def corpus_stats(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Store and return per-TLD statistics for the enriched corpus."""
    feeds = Feeds(spark, data_dir, day)
    return feeds.platform.lake.corpus_statistics.replace(
        corpus_reports.statistics(feeds.enriched_corpus)
    )


def search_corpus(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    filters: Mapping[str, search.Filter] = SAVED_FILTERS,
    size: int = 100,
) -> DataFrame:
    """Return the first ``size`` hits for each exact-match filter on the enriched corpus."""
    fields = ["a_records", "nameservers", "ns_apex", "has_dnssec"]
    return flatten_arrays(
        search.filter_documents(
            Feeds(spark, data_dir, day).enriched_corpus, filters, fields, size
        )
    )


def search_names(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    texts: Sequence[str] = SAVED_SEARCHES,
) -> DataFrame:
    """Return the closest domain names for each search term using fuzzy matching."""
    return search.fuzzy_search(Feeds(spark, data_dir, day).corpus_names, texts)


def ns_cohorts(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Group domains into cohorts with the same nameserver set or nameserver operator.

    A cohort with many new domains suggests bulk registration by a single registrant.
    """
    return corpus_reports.nameserver_cohorts(
        Feeds(spark, data_dir, day).enriched_corpus
    )


def name_series_campaigns(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find series of domains that differ only in leading or trailing digits, with their top nameserver operator."""
    return corpus_reports.find_bulk_registrations(
        Feeds(spark, data_dir, day).enriched_corpus
    )


def new_domain_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each newly listed domain's time to first resolution, first certificate and removal.

    Disposable phishing domains tend to reach all three within days.
    """
    feeds = Feeds(spark, data_dir)
    periods = snapshots.compute_listing_periods(feeds.snapshots.names())
    return corpus_reports.triage_new_domains(
        periods, feeds.records(records.ADDRESS_TYPES), feeds.certified_names
    )


def subdomain_inventory(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count each domain's subdomains seen in certificates and DNS, and flag whether the domain is in the corpus."""
    feeds = Feeds(spark, data_dir, day)
    return corpus_reports.subdomain_inventory(
        feeds.certified_names, feeds.records(), feeds.corpus_names
    )


def consolidate_domains(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Load the corpus and four other datasets into a lake, run the consolidation job, and return the added columns."""
    feeds = Feeds(spark, data_dir, day)
    lake = feeds.platform.lake
    run_concurrently(
        spark,
        lambda: lake.corpus.publish(feeds.corpus),
        lambda: lake.ranking.replace(feeds.ranking),
        lambda: lake.certified_values.add(
            certificates.certified_values(feeds.observations)
        ),
        lambda: lake.dns_lifetimes.add(records.to_lifetime_rows(feeds.records())),
        lambda: lake.first_registrations.add(
            zone_events.first_registrations(feeds.zone_events)
        ),
    )
    corpus_upkeep.consolidate_domains(feeds.platform, day)
    added_cols = (
        "best_rank",
        "ct_names",
        "dns_first_seen",
        "dns_last_seen",
        "registered_at",
    )
    return flatten_arrays(
        lake.corpus.current(), "tld", "fqdn", "index_date", *added_cols
    )
