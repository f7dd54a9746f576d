"""Extract name observations from Certificate Transparency log entries and aggregate them per domain."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apexwatch.functions.names import normalize_name
from apexwatch.functions.sketches import distinct_sketch
from apexwatch.functions.times import utc_day
from apexwatch.operators.common import filter_non_empty, union_all
from apexwatch.operators.joins import lookup_join
from apexwatch.operators.suffixes import SuffixList
from apexwatch.scratch import materialize

ENTRY_KEY = ("ct_log_source", "cert_index")

# Maps each count and sketch column prefix to the source column whose distinct values are counted.
_COUNTED = {"fqdn": "fqdn", "asn": "asn", "country": "country", "ip4": "resolved_ip4"}


def certified_names(entries: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Explode entries into one row per name. Redeliveries are kept, as they do not affect distinct counts."""
    exploded = entries.selectExpr(
        *ENTRY_KEY, "observed_at", "explode_outer(dns_names) AS name"
    )
    names = exploded.select(*ENTRY_KEY, "observed_at", "name.*").withColumns(
        {
            "dns_name": normalize_name("dns_name"),
            "observed_date": utc_day("observed_at"),
        }
    )
    normalized = filter_non_empty(names, "dns_name").selectExpr(
        "if(startswith(dns_name, '*.'), substr(dns_name, 3), dns_name) AS fqdn",
        "observed_date",
        *ENTRY_KEY,
        "int(startswith(dns_name, '*.')) AS has_wildcard",
        "coalesce(resolved_ip4, 0) AS resolved_ip4",
        "coalesce(resolved_ip6, '') AS resolved_ip6",
        "coalesce(asn, 0) AS asn",
        "coalesce(country, '') AS country",
        "if(dnssec_ad, 1, 0) AS dnssec_ad",
        "coalesce(ttl, 0) AS ttl",
        "observed_at",
    )
    return suffixes.with_apex(normalized, "fqdn").select(
        "fqdn", "apex", *normalized.columns[1:]
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate log entries. Redeliveries are exact copies, so it does not matter which row is kept."""
    return entries.dropDuplicates(["cert_index", "ct_log_source"])


def extract_observations(entries: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return one observation per name in each deduplicated log entry."""
    return certified_names(deduplicate_entries(entries), suffixes)


def exact_rollup(observations: DataFrame) -> DataFrame:
    """Compute exact distinct counts, wildcard use and the DNSSEC ratio per apex and day.

    The placeholders 0 and '' are included in the distinct counts.
    """
    return observations.groupBy("apex", "observed_date").agg(
        *(
            F.expr(f"count(DISTINCT {column}) AS {name}_count")
            for name, column in _COUNTED.items()
        ),
        F.expr("max(has_wildcard) AS has_wildcard"),
        F.expr("count(*) AS observations"),
        F.expr("avg(dnssec_ad) AS dnssec_ratio"),
    )


def certified_values(observations: DataFrame) -> DataFrame:
    """Unpivot each observation's name, ASN, country and address into unaggregated ``field``/``value`` rows."""
    stack_args = ", ".join(
        f"'{name}', string({column})" for name, column in _COUNTED.items()
    )
    return observations.selectExpr(
        "apex",
        f"stack({len(_COUNTED)}, {stack_args}) AS (field, value)",
        *("observed_date AS first_seen", "observed_date AS last_seen", "has_wildcard"),
        *("1L AS observations", "bigint(dnssec_ad) AS validated"),
    )


def merge_certified_values(values: DataFrame) -> DataFrame:
    """Aggregate to one row per apex, field and value, so distinct counts stay exact without the raw observations."""
    return values.groupBy("apex", "field", "value").agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("max(has_wildcard) AS has_wildcard"),
        F.expr("sum(observations) AS observations"),
        F.expr("sum(validated) AS validated"),
    )


def document_aggregates(values: DataFrame) -> DataFrame:
    """Compute the certificate fields of each apex's document from its merged ``certified_values``."""
    return values.groupBy("apex").agg(
        F.expr("count_if(field = 'fqdn') AS ct_names"),
        F.expr("count_if(field = 'asn') AS ct_asns"),
        F.expr("count_if(field = 'country') AS ct_countries"),
        F.expr("count_if(field = 'ip4') AS ct_ip4s"),
        F.expr("min(first_seen) AS ct_first_seen"),
        F.expr("max(last_seen) AS ct_last_seen"),
        F.expr("max(has_wildcard) = 1 AS ct_wildcard"),
        F.expr("sum(validated) / sum(observations) AS ct_dnssec_ratio"),
    )


def name_history(observations: DataFrame, first: date, last: date) -> DataFrame:
    """Return one row per name and observed day in a range, with its first-seen date and its apex's daily metrics.

    Windows run only over the daily aggregates of a name or an apex, so an apex can have any number of names.
    """
    daily_names = materialize(
        observations.filter(F.col("observed_date") <= last)
        .groupBy("apex", "observed_date", "fqdn")
        .agg(
            F.count_distinct(*ENTRY_KEY).alias("entries"),
            F.expr("max(has_wildcard) AS has_wildcard"),
        )
        .withColumn("first_seen", F.expr("min(observed_date) OVER (PARTITION BY fqdn)"))
    )
    trends = materialize(
        daily_names.groupBy("apex", "observed_date")
        .agg(
            F.expr("count(*) AS day_names"),
            F.expr("count_if(first_seen = observed_date) AS day_new_names"),
        )
        .withColumn(
            "known_names",
            F.expr(
                "sum(day_new_names) OVER (PARTITION BY apex ORDER BY observed_date)"
            ),
        )
    )
    return lookup_join(
        daily_names.filter(F.col("observed_date") >= first),
        trends,
        ["apex", "observed_date"],
    )


def rollup_states(observations: DataFrame) -> DataFrame:
    """Compute sketches and sums per apex and day that can be merged across batches and days."""
    return observations.groupBy("apex", "observed_date").agg(
        *(
            distinct_sketch(column).alias(f"{name}_sketch")
            for name, column in _COUNTED.items()
        ),
        F.expr("max(has_wildcard) AS has_wildcard"),
        F.expr("count(*) AS observations"),
        F.expr("sum(dnssec_ad) AS validated"),
    )


def merge_states(
    states: DataFrame, keys: Sequence[str] = ("apex", "observed_date")
) -> DataFrame:
    """Merge aggregate states by ``keys``. A value present in several sketches is counted once."""
    return states.groupBy(*keys).agg(
        *(
            F.expr(f"hll_union_agg({name}_sketch) AS {name}_sketch")
            for name in _COUNTED
        ),
        F.expr("max(has_wildcard) AS has_wildcard"),
        F.expr("sum(observations) AS observations"),
        F.expr("sum(validated) AS validated"),
        F.expr("min(observed_date) AS first_seen"),
        F.expr("max(observed_date) AS last_seen"),
    )


def _sketch_estimate_exprs() -> list[str]:
    return [f"hll_sketch_estimate({name}_sketch) AS {name}_count" for name in _COUNTED]


def daily_estimates(states: DataFrame) -> DataFrame:
    """Compute metrics from merged states, with one row per apex and day."""
    return states.selectExpr(
        "apex",
        "observed_date",
        *_sketch_estimate_exprs(),
        "has_wildcard",
        "observations",
        "validated / observations AS dnssec_ratio",
    )


def apex_trends(states: DataFrame, first: date, last: date) -> DataFrame:
    """Compute each apex's metrics over a date range, using only the daily states."""
    merged = merge_states(
        states.filter(F.col("observed_date").between(first, last)), ["apex"]
    )
    return merged.selectExpr(
        "apex",
        "first_seen",
        "last_seen",
        "has_wildcard",
        "observations",
        "validated / observations AS dnssec_ratio",
        *_sketch_estimate_exprs(),
    )


def find_index_gaps(
    entries: DataFrame, block_bits: Sequence[int] = (15, 39, 63)
) -> DataFrame:
    """Find the missing index ranges between each log's first and last entry.

    To avoid sorting a whole log in one task, gaps are first found within blocks of consecutive indexes, then
    between the spans of those blocks within progressively larger blocks. The last level covers the whole log.
    """
    spans = entries.selectExpr(
        "ct_log_source", "cert_index AS low", "cert_index AS high"
    ).distinct()
    gaps = []
    for bits in block_bits:
        block_id = F.lit(0) if bits == block_bits[-1] else F.shiftright("low", bits)
        bucketed = spans.withColumn("block", block_id)
        previous_high = F.lag("high").over(
            Window.partitionBy("ct_log_source", "block").orderBy("low")
        )
        gaps.append(
            bucketed.select("ct_log_source", "low", previous_high.alias("previous"))
        )
        spans = bucketed.groupBy("ct_log_source", "block").agg(
            F.expr("min(low) AS low"), F.expr("max(high) AS high")
        )
    return (
        union_all(gaps)
        .filter("previous + 1 < low")
        .selectExpr(
            "ct_log_source",
            "previous + 1 AS gap_start",
            "low - 1 AS gap_end",
            "low - previous - 1 AS missing_entries",
        )
    )
