"""Aggregate each domain's DNS records into a single-row infrastructure profile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.names import operator_domain
from apexwatch.operators.records import has_type

RECORD_SETS = {
    "a_records": "A",
    "aaaa_records": "AAAA",
    "nameservers": "NS",
    "mx_records": "MX",
}
PROFILE_TYPES = (*RECORD_SETS.values(), "DS", "DNSKEY")
PROFILE_FIELDS = (*RECORD_SETS, "ns_apex", "has_dnssec", "record_count")


def aggregate_profiles(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate records by key into sorted A, AAAA, NS and MX sets, DNS operator, DNSSEC flag and record count.

    Sets are partially aggregated map-side, so only distinct values are shuffled, even for very large domains.
    """
    record_sets = [
        F.expr(
            f"sort_array(collect_set(if(query_type = '{query_type}', response, NULL))) AS {name}"
        )
        for name, query_type in RECORD_SETS.items()
    ]
    profiles = (
        records.filter(has_type(PROFILE_TYPES))
        .groupBy(*keys)
        .agg(
            *record_sets,
            F.expr("bool_or(query_type IN ('DS', 'DNSKEY')) AS has_dnssec"),
            F.expr("count(*) AS record_count"),
            F.expr("coalesce(min(if(query_type = 'NS', ttl, NULL)), 0) AS ns_ttl"),
        )
    )
    ns_apex = operator_domain(F.expr("coalesce(get(nameservers, 0), '')"))
    return profiles.withColumn("ns_apex", ns_apex).select(
        *keys, *PROFILE_FIELDS, "ns_ttl"
    )


def build_daily_profiles(records: DataFrame) -> DataFrame:
    """Build one profile per day, basis and apex, across all sources and query names."""
    # Spark uses sort-based aggregation to collect sets, which is fastest with the highest-cardinality key first.
    profiles = aggregate_profiles(records, ["apex", "observed_date", "basis"])
    return profiles.select("observed_date", "basis", "apex", *PROFILE_FIELDS)


def limit_profiles(profiles: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` profiles, ordered by apex for reproducibility. Zero or None means no limit."""
    return profiles.orderBy("apex").limit(limit) if limit else profiles
