"""Pivot from a host (an IP address, nameserver or mail server) to the domains that use it."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.sketches import distinct_sketch
from apexwatch.operators.common import top_n_per_group
from apexwatch.operators.joins import broadcast_if_small, salted_join, skew_join
from apexwatch.operators.records import (
    HOST_TYPES,
    LINK_TYPES,
    filter_domain_records,
    has_type,
)
from apexwatch.operators.suffixes import SuffixList
from apexwatch.scratch import materialize

HOST_KEY = ["query_type", "response"]


def flagged_domains(verdicts: DataFrame) -> DataFrame:
    """Return the distinct lowercased names with at least one abusive verdict, as ``apex``."""
    return (
        verdicts.filter("verdict = 'abusive' AND fqdn IS NOT NULL")
        .selectExpr("lower(fqdn) AS apex")
        .distinct()
    )


def with_abuse_flag(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add a ``flagged`` column that is true if the row's apex was reported as abusive (case-insensitive)."""
    flagged = broadcast_if_small(
        flagged_domains(verdicts).selectExpr("apex AS lowered", "true AS flagged")
    )
    joined = skew_join(
        df.withColumn("lowered", F.lower("apex")), flagged, ["lowered"], "left"
    )
    return joined.selectExpr(*df.columns, "flagged IS NOT NULL AS flagged")


def domains_on_hosts(records: DataFrame, hosts: Sequence[tuple[str, str]]) -> DataFrame:
    """Return every domain observed on the given ``(type, response)`` hosts.

    The filter is pushed down to the scan, so nearly all row groups are skipped when history is sorted by response.
    """
    responses_by_type = defaultdict(list)
    for query_type, response in hosts:
        responses_by_type[query_type].append(response)
    host_filter = reduce(
        or_,
        (
            has_type([query_type]) & F.col("response").isin(responses)
            for query_type, responses in responses_by_type.items()
        ),
    )
    return (
        filter_domain_records(records.filter(host_filter))
        .groupBy(*HOST_KEY, "apex")
        .agg(
            F.expr("min(observed_date) AS first_seen"),
            F.expr("max(observed_date) AS last_seen"),
            F.expr("count(*) AS records"),
            F.expr("count(DISTINCT query_name) AS query_names"),
        )
    )


def neighbours_of_flagged(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the unflagged domains on each host used by a flagged domain, with the number of overlapping days.

    Domains are joined to one summary row per host instead of self-joined, so the cost stays linear in the
    number of domains, even for a domain parking address.
    """
    host_records = filter_domain_records(records, HOST_TYPES)
    domain_host_days = host_records.groupBy("apex", *HOST_KEY).agg(
        F.expr("collect_set(observed_date) AS days")
    )
    links = materialize(with_abuse_flag(domain_host_days, verdicts))
    domain_counts = links.groupBy(*HOST_KEY).agg(
        F.expr("count_if(flagged) AS flagged_domains"),
        F.expr("count(*) AS host_domains"),
    )
    flagged_days = (
        links.filter("flagged")
        .selectExpr(*HOST_KEY, "explode(days) AS day")
        .groupBy(*HOST_KEY)
        .agg(F.expr("collect_set(day) AS flagged_days"))
    )
    return salted_join(
        links.filter("NOT flagged"),
        domain_counts.join(flagged_days, HOST_KEY),
        HOST_KEY,
    ).selectExpr(
        *HOST_KEY,
        "apex",
        "flagged_domains",
        "host_domains",
        "bigint(size(array_intersect(days, flagged_days))) AS shared_days",
    )


def top_shared_hosts(
    records: DataFrame, types: Sequence[str] = LINK_TYPES, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` hosts by record count for each source and record type."""
    hosts = (
        records.filter(has_type(types))
        .groupBy("source", *HOST_KEY)
        .agg(F.expr("count(*) AS records"), F.expr("count(DISTINCT apex) AS domains"))
    )
    top_hosts = top_n_per_group(
        hosts, ["source", "query_type"], [F.desc("records"), "response"], top_n
    )
    return top_hosts.select(
        "source", "query_type", "position", "response", "records", "domains"
    )


def estimate_rolling_host_counts(records: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct domains and query names per host and observed day over the trailing ``window_days``.

    The window runs over one pre-aggregated HyperLogLog sketch per host and day rather than over raw records.
    """
    daily_sketches = (
        filter_domain_records(records, HOST_TYPES)
        .groupBy("response", "query_type", "observed_date")
        .agg(
            F.expr("count(*) AS records"),
            distinct_sketch("apex").alias("domains"),
            distinct_sketch("query_name").alias("query_names"),
        )
    )
    window_spec = f"""(PARTITION BY response, query_type ORDER BY unix_date(observed_date)
                  RANGE BETWEEN {window_days - 1:d} PRECEDING AND CURRENT ROW)"""
    return daily_sketches.selectExpr(
        *HOST_KEY,
        "observed_date",
        f"sum(records) OVER {window_spec} AS records",
        f"hll_sketch_estimate(hll_union_agg(domains) OVER {window_spec}) AS domains",
        f"hll_sketch_estimate(hll_union_agg(query_names) OVER {window_spec}) AS query_names",
    )


def host_links(records: DataFrame) -> DataFrame:
    """Return the distinct daily links between domains and their lowercased nameservers and mail hosts."""
    host_records = filter_domain_records(records, ["NS", "MX"])
    return host_records.selectExpr(
        "lower(response) AS host", "query_type AS host_type", "apex", "observed_date"
    ).distinct()


def describe_hosts(
    links: DataFrame, observations: DataFrame, suffixes: SuffixList
) -> DataFrame:
    """Return each linked host per day with its own apex, domain count and resolved IP addresses."""
    hosts = links.groupBy("host", "observed_date", "host_type").agg(
        F.expr("count(*) AS domains")
    )
    addresses = (
        observations.filter("record_type IN ('A', 'AAAA')")
        .groupBy(F.expr("fqdn AS host"), "observed_date")
        .agg(
            F.expr("collect_set(value) FILTER (WHERE record_type = 'A') AS a_records"),
            F.expr(
                "collect_set(value) FILTER (WHERE record_type = 'AAAA') AS aaaa_records"
            ),
        )
    )
    resolved = hosts.join(addresses, ["host", "observed_date"], "left").withColumns(
        {
            name: F.expr(f"coalesce(sort_array({name}), array())")
            for name in ("a_records", "aaaa_records")
        }
    )
    return suffixes.with_apex(resolved, "host", "host_apex")
