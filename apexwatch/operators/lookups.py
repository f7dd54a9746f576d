"""Clean, deduplicate and analyze answers from the platform's own forward and reverse DNS lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.addresses import ip4_to_number, number_to_ip4, is_ip4
from apexwatch.functions.names import normalize_name
from apexwatch.functions.times import utc_day
from apexwatch.operators.common import (
    compare_sets,
    evaluate_once,
    latest_by_key,
    filter_latest_day,
    filter_non_empty,
)
from apexwatch.operators.joins import salted_join, skew_join
from apexwatch.operators.records import filter_domain_records, has_type
from apexwatch.operators.suffixes import SuffixList
from apexwatch.scratch import materialize

LOOKUP_TYPES = ("A", "AAAA", "MX", "NS", "TXT")
OBSERVATION_KEY = ("fqdn", "record_type", "value", "observed_date")


def clean_answers(answers: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return valid forward answers with normalized names, a UTC date and an apex. Retries are not deduplicated."""
    value = F.when(
        F.expr("record_type IN ('MX', 'NS')"), normalize_name("value")
    ).otherwise(F.col("value"))
    cleaned = answers.filter(F.col("record_type").isin(*LOOKUP_TYPES)).withColumns(
        {
            "fqdn": normalize_name("fqdn"),
            "value": value,
            "observed_date": utc_day("observed_at"),
            "ttl": F.expr("coalesce(ttl, 0)"),
        }
    )
    valid = filter_non_empty(filter_non_empty(cleaned, "fqdn"), "value")
    return suffixes.with_apex(valid, "fqdn").select(
        *OBSERVATION_KEY, "apex", "ttl", "observed_at"
    )


def newest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest observation per name, type, value and day, breaking ties by highest TTL."""
    return latest_by_key(answers, OBSERVATION_KEY, ["observed_at", "ttl"])


def address_targets(observations: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the distinct valid IPv4 addresses observed on the latest day, or only the lowest ``limit`` of them."""
    addresses = filter_latest_day(observations).filter(
        F.expr("record_type = 'A'") & is_ip4("value")
    )
    targets = addresses.selectExpr("value AS ip", "observed_date").distinct()
    targets = targets.select("ip", ip4_to_number("ip").alias("ip4"), "observed_date")
    return targets.orderBy("ip4").limit(limit) if limit else targets


def clean_ptr_answers(answers: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return normalized reverse answers with a valid IPv4 address and a PTR name. Retries are not deduplicated."""
    resolved = filter_non_empty(answers.withColumn("ptr", normalize_name("ptr")), "ptr")
    valid = evaluate_once(resolved, "ip4", ip4_to_number("ip")).filter(
        "ip4 IS NOT NULL"
    )
    return suffixes.with_apex(valid, "ptr", "ptr_apex").select(
        "ip4",
        utc_day("observed_at").alias("observed_date"),
        "ptr",
        "ptr_apex",
        F.expr("coalesce(asn, 0) AS asn"),
        F.expr("coalesce(country, '') AS country"),
        F.expr("observed_at AS last_seen"),
    )


def rejected_ptr_answers(answers: DataFrame) -> DataFrame:
    """Return reverse answers whose address is null or not valid IPv4."""
    return answers.filter(F.isnull("ip") | ~is_ip4("ip"))


def newest_ptr_answers(answers: DataFrame) -> DataFrame:
    """Return the full row of the latest PTR answer per address and day."""
    return latest_by_key(
        answers, ["ip4", "observed_date"], ["last_seen", "ptr", "asn", "country"]
    )


def reverse_name_periods(reverse_dns: DataFrame) -> DataFrame:
    """Summarize each address and PTR name: dates seen, most recent network, and whether it is the latest name."""
    periods = reverse_dns.groupBy("ip4", "ptr").agg(
        F.expr("max(struct(observed_date, ptr_apex, asn, country)) AS last"),
        F.expr("min(observed_date) AS first_seen"),
        F.expr("count(*) AS days_seen"),
    )
    return periods.withColumn("ip", number_to_ip4("ip4")).selectExpr(
        *(
            "ip4",
            "ptr",
            "ip",
            "last.ptr_apex",
            "last.asn",
            "last.country",
            "first_seen",
        ),
        *("last.observed_date AS last_seen", "days_seen"),
        "last.observed_date = max(last.observed_date) OVER (PARTITION BY ip4) AS is_latest",
    )


def with_reverse_name_as_of(records: DataFrame, reverse_dns: DataFrame) -> DataFrame:
    """As-of join each domain, address and day to the latest PTR name observed on or before that day.

    An address has at most one PTR name per day, so its full history fits in a small array that is searched per row.
    """
    a_records = materialize(
        filter_domain_records(records, ["A"])
        .selectExpr("apex", "response AS ip", "observed_date")
        .distinct()
    )
    ptr_history = reverse_dns.groupBy("ip4").agg(
        F.expr(
            "sort_array(collect_list(struct(observed_date AS day, ptr, ptr_apex)), false) AS past"
        )
    )
    joined = salted_join(
        a_records, ptr_history.withColumn("ip", number_to_ip4("ip4")), ["ip"], "left"
    )
    return joined.withColumn(
        "known", F.expr("get(filter(past, name -> name.day <= observed_date), 0)")
    ).selectExpr(
        *a_records.columns,
        "known.ptr",
        "known.ptr_apex",
        "known.day AS ptr_date",
        "datediff(observed_date, known.day) AS age_days",
    )


def compare_with_feed(observations: DataFrame, records: DataFrame) -> DataFrame:
    """Count queried names whose feed answers are identical, overlapping, disjoint or missing, per day and type."""
    feed = records.filter(has_type(LOOKUP_TYPES)).selectExpr(
        "lower(query_name) AS fqdn",
        "query_type AS record_type",
        "if(query_type IN ('NS', 'MX'), lower(response), response) AS value",
        "observed_date",
    )
    # The feed has far more names than were queried, so reduce it with a semi-join before comparing.
    query_key = ["fqdn", "record_type", "observed_date"]
    matched_feed = skew_join(
        feed, observations.select(*query_key).distinct(), query_key, "left_semi"
    )
    comparison = (
        compare_sets(own=observations.select(*OBSERVATION_KEY), in_feed=matched_feed)
        .groupBy(*query_key)
        .agg(
            F.expr("bool_or(in_feed) AS measured"),
            F.expr("bool_or(own AND in_feed) AS some_shared"),
            F.expr("bool_and(own AND in_feed) AS all_shared"),
        )
    )
    return comparison.groupBy("observed_date", "record_type").agg(
        F.expr("count(*) AS own_names"),
        F.expr("count_if(NOT measured) AS not_in_feed"),
        F.expr("count_if(all_shared) AS same_answers"),
        F.expr("count_if(some_shared AND NOT all_shared) AS overlapping"),
        F.expr("count_if(measured AND NOT some_shared) AS disjoint"),
    )
