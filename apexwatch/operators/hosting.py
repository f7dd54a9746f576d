"""Hosting reports by IP address, routed prefix and network (ASN)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.addresses import ip4_to_number
from apexwatch.operators.common import evaluate_once
from apexwatch.operators.joins import broadcast_if_small, skew_join
from apexwatch.operators.pivots import with_abuse_flag
from apexwatch.operators.records import ADDRESS_TYPES, filter_domain_records
from apexwatch.operators.registries import locate_addresses
from apexwatch.scratch import materialize


def _routed_address_records(records: DataFrame) -> DataFrame:
    return filter_domain_records(records.filter("ip_prefix != ''"), ADDRESS_TYPES)


def weekly_prefix_ranking(records: DataFrame) -> DataFrame:
    """Rank prefixes by hosted domain count each week, and include the previous week's rank.

    Ranks are derived from a histogram of the domain counts to avoid sorting a week's prefixes in a single task.
    """
    weekly_counts = materialize(
        _routed_address_records(records)
        .select(
            F.trunc("observed_date", "week").alias("week_start"),
            "ip_prefix",
            "apex",
            "response",
        )
        .groupBy("week_start", "ip_prefix")
        .agg(
            F.expr("count(DISTINCT apex) AS domains"),
            F.expr("count(DISTINCT response) AS addresses"),
        )
    )
    rank_expr = "1 - count + sum(count) OVER (PARTITION BY week_start ORDER BY domains DESC) AS rank"
    ranks = (
        weekly_counts.groupBy("week_start", "domains")
        .count()
        .selectExpr("week_start", "domains", rank_expr)
    )
    return skew_join(
        weekly_counts, broadcast_if_small(ranks), ["week_start", "domains"]
    ).selectExpr(
        *weekly_counts.columns,
        "rank",
        """max(rank) OVER (PARTITION BY ip_prefix ORDER BY unix_date(week_start)
                           RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING) AS previous_rank""",
    )


def abuse_by_prefix(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute each prefix's share of domains flagged for abuse, and its lift over the share across all domains."""
    prefix_domains = (
        _routed_address_records(records)
        .selectExpr("ip_prefix", "lower(apex) AS apex")
        .distinct()
    )
    with_flags = materialize(with_abuse_flag(prefix_domains, verdicts))
    overall_share = (
        with_flags.select("apex", "flagged")
        .distinct()
        .agg(F.expr("avg(int(flagged))"))
        .scalar()
    )
    prefix_stats = with_flags.groupBy("ip_prefix").agg(
        F.expr("count(*) AS domains"),
        F.expr("count_if(flagged) AS flagged_domains"),
        F.expr("avg(int(flagged)) AS abuse_share"),
    )
    return prefix_stats.withColumn("lift", F.try_divide("abuse_share", overall_share))


def count_by_network(records: DataFrame) -> DataFrame:
    """Compute exact domain, address and record counts per network, per country and overall."""
    counts = (
        filter_domain_records(records, ADDRESS_TYPES)
        .groupBy("country", "asn", "apex", "response")
        .count()
    )
    # A rollup of empty input has no grand total row, so add a zero-count placeholder to guarantee one.
    placeholder = records.sparkSession.range(1).selectExpr("0L AS count")
    totals = (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .rollup("country", "asn")
        .agg(
            F.expr(
                "array('network', 'country', 'all')[grouping(country) + grouping(asn)] AS scope"
            ),
            F.expr("count(DISTINCT apex) AS domains"),
            F.expr("count(DISTINCT response) AS addresses"),
            F.expr("sum(count) AS records"),
        )
    )
    return totals.filter("records > 0 OR scope = 'all'").selectExpr(
        "scope",
        "coalesce(country, '*') AS country",
        "coalesce(asn, -1) AS asn",
        "domains",
        "addresses",
        "records",
    )


def detect_fast_flux(
    records: DataFrame,
    max_ttl: int = 300,
    window_days: int = 7,
    min_addresses: int = 10,
    min_networks: int = 3,
) -> DataFrame:
    """Find the days on which a domain's trailing window has many low-TTL addresses across several networks.

    A domain can meet both thresholds in a window only if it meets them over its full history, so other domains
    are filtered out before rows are exploded into their windows.
    """
    low_ttl_records = materialize(
        filter_domain_records(records.filter(f"ttl BETWEEN 1 AND {max_ttl:d}"), ["A"])
        .groupBy(
            "apex",
            "response",
            F.expr("nullif(asn, 0) AS asn"),
            F.expr("observed_date AS day"),
        )
        .agg(F.expr("min(ttl) AS ttl"))
    )
    distinct_counts = [
        F.expr("count(DISTINCT response) AS addresses"),
        F.expr("count(DISTINCT asn) AS networks"),
    ]
    meets_thresholds = (
        f"addresses >= {min_addresses:d} AND networks >= {min_networks:d}"
    )
    candidates = (
        low_ttl_records.groupBy("apex")
        .agg(*distinct_counts)
        .filter(meets_thresholds)
        .select("apex")
    )
    return (
        skew_join(low_ttl_records, broadcast_if_small(candidates), ["apex"])
        .withColumn(
            "observed_date",
            F.expr(f"explode(sequence(day, date_add(day, {window_days - 1:d})))"),
        )
        .groupBy("apex", "observed_date")
        .agg(
            *distinct_counts,
            F.expr("count(DISTINCT day) AS active_days"),
            F.expr("min(ttl) AS min_ttl"),
            F.expr("max(day) AS last_day"),
        )
        .filter(f"last_day = observed_date AND {meets_thresholds}")
        .drop("last_day")
    )


def describe_addresses(
    records: DataFrame, reverse_dns: DataFrame, delegated: DataFrame, whois: DataFrame
) -> DataFrame:
    """Summarize each hosting address: domain count, registry holder, PTR name and whether it is forward-confirmed."""
    forward_names = (
        filter_domain_records(records, ["A"])
        .groupBy(F.expr("response AS ip"), "apex", F.expr("lower(query_name) AS ptr"))
        .agg(
            F.expr("min(observed_date) AS first_seen"),
            F.expr("max(observed_date) AS last_seen"),
        )
    )
    reverse_names = materialize(
        reverse_dns.groupBy("ip4").agg(F.expr("max_by(ptr, observed_date) AS ptr"))
    )
    addresses = (
        evaluate_once(forward_names, "ip4", ip4_to_number("ip"))
        .filter("ip4 IS NOT NULL")
        .join(reverse_names.withColumn("confirms", F.lit(True)), ["ip4", "ptr"], "left")
        .groupBy("ip4", "ip")
        .agg(
            F.expr("count(DISTINCT apex) AS domains"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
            F.expr("count(confirms) > 0 AS forward_confirmed"),
        )
    )
    return locate_addresses(
        addresses.join(reverse_names, "ip4", "left"), delegated, whois
    ).selectExpr(
        "ip",
        "domains",
        "first_seen",
        "last_seen",
        "country AS registry_country",
        "org AS registry_org",
        "ptr",
        "forward_confirmed",
    )
