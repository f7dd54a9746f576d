"""Normalize raw DNS measurements into records, derive their latest state and audit loads."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.names import strip_trailing_dots
from apexwatch.functions.parsing import UINT32_MAX, to_sql_literals, parse_unsigned
from apexwatch.operators.common import latest_by_key, filter_non_empty
from apexwatch.operators.joins import skew_join
from apexwatch.operators.suffixes import SuffixList
from apexwatch.scratch import materialize

# Maps each supported record type to the SQL expression that extracts its response from a measurement.
RESPONSE_BY_TYPE = {
    "A": "ip4_address",
    "AAAA": "ip6_address",
    "NS": "ns_address",
    "MX": "mx_address",
    "CNAME": "cname_name",
    "DNAME": "dname_name",
    "TXT": "txt_text",
    "SOA": "soa_mname",
    "DS": "string(coalesce(ds_key_tag, 0))",
    "DNSKEY": "string(coalesce(dnskey_algorithm, 0))",
}
RECORD_TYPES = tuple(RESPONSE_BY_TYPE)
NAME_VALUED_TYPES = ("NS", "MX", "CNAME", "DNAME", "SOA")
ADDRESS_TYPES = ("A", "AAAA")
HOST_TYPES = ("A", "AAAA", "NS", "MX")
LINK_TYPES = ("A", "NS", "MX")
RECORD_KEY = ("apex", "query_type", "response")
RETENTION_DAYS = 180

# Ordered from least to most complete, which is also alphabetical order.
BASES = ("toplist", "zonefile")


def unify_response_columns(
    measurements: DataFrame, types: Sequence[str] = RECORD_TYPES
) -> DataFrame:
    """Combine the type-specific value columns into one ``response`` column and fill defaults, keeping all rows.

    The record type comes from the response, so an address resolved via a CNAME is attributed to the queried name.
    Only the value columns for ``types`` are read. Other types get a null response.
    """
    when_clauses = " ".join(
        f"WHEN '{record_type}' THEN {RESPONSE_BY_TYPE[record_type]}"
        for record_type in types
    )
    unified = measurements.selectExpr(
        "query_name",
        "response_type AS query_type",
        f"CASE response_type {when_clauses} END AS response",
        "coalesce(response_ttl, 0) AS ttl",
        "coalesce(country, '') AS country",
        "as_number AS asn",
        "coalesce(as_full, '') AS asn_name",
        "coalesce(ip_prefix, '') AS ip_prefix",
        "basis",
        "source",
        "data_date AS observed_date",
    )
    response = F.when(
        has_type(NAME_VALUED_TYPES), strip_trailing_dots("response")
    ).otherwise(F.col("response"))
    asn = F.coalesce(parse_unsigned(F.col("asn"), UINT32_MAX), F.lit(0))
    return unified.withColumns(
        {
            "query_name": strip_trailing_dots("query_name"),
            "response": response,
            "asn": asn,
        }
    )


def has_type(types: Sequence[str]) -> Column:
    return F.expr(f"query_type IN ({to_sql_literals(types)})")


def filter_records(
    records: DataFrame, types: Sequence[str] = RECORD_TYPES
) -> DataFrame:
    """Return the records of the given types that have a non-empty response."""
    return filter_non_empty(records.filter(has_type(types)), "response")


def normalize_measurements(
    measurements: DataFrame, suffixes: SuffixList, types: Sequence[str] = RECORD_TYPES
) -> DataFrame:
    """Convert raw measurements to history records with an apex column, without deduplicating or shuffling."""
    valid_records = filter_records(unify_response_columns(measurements, types), types)
    return suffixes.with_apex(valid_records, "query_name").select(
        "apex", *valid_records.columns
    )


def filter_domain_records(
    records: DataFrame, types: Sequence[str] = RECORD_TYPES
) -> DataFrame:
    """Return the records of the given types that belong to a registered domain."""
    return filter_non_empty(records.filter(has_type(types)), "apex")


def get_queried_names(measurements: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return each distinct query name with its apex."""
    names = measurements.select(
        strip_trailing_dots("query_name").alias("name")
    ).distinct()
    return suffixes.with_apex(names, "name")


def to_latest_state_rows(records: DataFrame, single_day: bool = False) -> DataFrame:
    """Project records to the latest-state schema. The result may still contain duplicate keys.

    ``latest_state`` sorts each task's entire input. Records that differ only by date are therefore hash-aggregated
    here, so only the remaining rows are sorted, after the shuffle. ``single_day`` skips this pre-aggregation, as
    one day has too few duplicates to justify its cost.
    """
    observations = records.selectExpr(
        *RECORD_KEY, "ttl", "source", "observed_date AS last_seen"
    )
    if single_day:
        return observations
    aggregated = observations.groupBy("source", "ttl", *reversed(RECORD_KEY)).agg(
        F.expr("max(last_seen) AS last_seen")
    )
    return aggregated.repartition(*RECORD_KEY).select(*observations.columns)


def latest_state(sighted: DataFrame) -> DataFrame:
    """Return the latest observation for each record key, regardless of the order in which days are merged."""
    return latest_by_key(sighted, RECORD_KEY, ["last_seen"])


def with_current_flag(latest_records: DataFrame) -> DataFrame:
    """Add ``domain_last_seen`` to latest-state rows, and an ``is_current`` flag for records seen on that date."""
    domain_last_seen = latest_records.groupBy("apex").agg(
        F.expr("max(last_seen) AS domain_last_seen")
    )
    return skew_join(latest_records, domain_last_seen, ["apex"]).withColumn(
        "is_current", F.expr("last_seen = domain_last_seen")
    )


def to_lifetime_rows(records: DataFrame) -> DataFrame:
    """Convert each record to a single-day lifetime row, ready to be merged."""
    return records.selectExpr(
        "apex", "observed_date AS dns_first_seen", "observed_date AS dns_last_seen"
    )


def merge_lifetimes(spans: DataFrame) -> DataFrame:
    """Return the first and last dates on which each domain had any record."""
    return spans.groupBy("apex").agg(
        F.expr("min(dns_first_seen) AS dns_first_seen"),
        F.expr("max(dns_last_seen) AS dns_last_seen"),
    )


def get_retention_cutoff(as_of: date, retention_days: int = RETENTION_DAYS) -> date:
    """Return the earliest date whose records are less than ``retention_days`` old."""
    return as_of - timedelta(retention_days - 1)


def count_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows per group, including duplicates, to reconcile a load with its source."""
    return df.groupBy(*group_cols).agg(F.expr("count(*) AS records"))


def audit_load(measurements: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Count the raw rows per source and day that were loaded, dropped as an unsupported type, or dropped as empty."""
    unified = suffixes.with_apex(unify_response_columns(measurements), "query_name")
    per_apex = unified.groupBy("basis", "source", "observed_date", "apex").agg(
        F.expr("count(*) AS raw"),
        F.count_if(has_type(RECORD_TYPES)).alias("wanted"),
        F.expr("count_if(response != '') AS loaded"),
    )
    return per_apex.groupBy(
        "basis", "source", F.expr("observed_date AS data_date")
    ).agg(
        F.expr("sum(raw) AS raw_rows"),
        F.expr("sum(loaded) AS loaded_rows"),
        F.expr("sum(raw - wanted) AS dropped_type"),
        F.expr("sum(wanted - loaded) AS dropped_empty"),
        F.expr("sum(if(apex = '', loaded, 0)) AS no_apex"),
        F.expr("count_if(apex != '' AND loaded > 0) AS apexes"),
    )


def summarize_zone_loads(records: DataFrame) -> DataFrame:
    """Count each zone's loaded records, distinct records across all sources, A records and distinct ASNs."""
    record_counts = materialize(
        records.groupBy(*RECORD_KEY, "source", "basis", "asn").count()
    )
    load_stats = record_counts.groupBy("source").agg(
        F.expr("sum(count) AS records"),
        F.expr("sum(if(query_type = 'A', count, 0)) AS a_records"),
        F.expr("count(DISTINCT nullif(asn, 0)) AS distinct_asns"),
        F.expr("bool_or(basis = 'zonefile') AS is_zone"),
    )
    distinct_records = record_counts.select(*RECORD_KEY).distinct()
    per_suffix = distinct_records.groupBy(
        F.expr("substr(apex, instr(apex, '.') + 1) AS suffix")
    ).count()
    per_zone = (
        per_suffix.selectExpr(
            "*", "explode(sequence(1, size(split(suffix, '[.]')))) AS labels"
        )
        .groupBy(F.expr("nullif(substring_index(suffix, '.', -labels), '') AS source"))
        .agg(F.expr("sum(count) AS current_rows"))
    )
    return (
        load_stats.filter("is_zone")
        .join(per_zone, "source", "left")
        .selectExpr(
            "source",
            "records",
            "coalesce(current_rows, 0) AS current_rows",
            "a_records",
            "distinct_asns",
        )
    )


def compute_ttl_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate quantiles of positive TTLs per source and type. Rank error is at most ``1 / accuracy``."""
    summary = (
        records.filter("ttl > 0")
        .groupBy("source", "query_type")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(ttl) AS min_ttl"),
            F.expr("max(ttl) AS max_ttl"),
            F.expr(
                f"percentile_approx(ttl, array(0.05, 0.5, 0.95), {accuracy:d}) AS quantiles"
            ),
        )
    )
    with_percentiles = summary.selectExpr(
        "*", "quantiles[0] AS p05", "quantiles[1] AS p50", "quantiles[2] AS p95"
    )
    return with_percentiles.drop("quantiles")
