"""Reports built from the domain corpus, alone or joined with other datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.names import label_count
from apexwatch.operators.common import compare_sets, filter_non_empty
from apexwatch.operators.records import ADDRESS_TYPES, filter_domain_records, has_type
from apexwatch.scratch import materialize


def statistics(documents: DataFrame) -> DataFrame:
    """Count total, new, DNSSEC-signed, resolving and mail-enabled domains per snapshot."""
    return documents.groupBy("tld", "index_date").agg(
        F.expr("count(*) AS domains"),
        F.expr("count_if(is_new) AS new_domains"),
        F.expr("count_if(has_dnssec) AS signed_domains"),
        F.expr(
            "count_if(size(a_records) + size(aaaa_records) > 0) AS resolving_domains"
        ),
        F.expr("count_if(size(mx_records) > 0) AS mail_domains"),
        F.expr("count_if(has_dnssec) / count(*) AS signed_share"),
    )


def nameserver_cohorts(documents: DataFrame) -> DataFrame:
    """Summarize each cohort of domains that share a nameserver set or a nameserver operator."""
    members = documents.selectExpr(
        "*",
        "stack(2, 'ns_set', array_join(nameservers, ','), 'ns_apex', ns_apex) AS (kind, cohort)",
    )
    return (
        members.filter("cohort != ''")
        .groupBy("kind", "cohort")
        .agg(
            F.expr("count(*) AS domains"),
            F.expr("count(DISTINCT tld) AS tlds"),
            F.expr("count_if(is_new) AS new_domains"),
            F.expr("count_if(has_dnssec) AS signed_domains"),
            F.expr("min(fqdn) AS first_domain"),
        )
    )


def find_bulk_registrations(documents: DataFrame, min_labels: int = 3) -> DataFrame:
    """Find groups of labels that differ only in leading or trailing digits, with their top nameserver operator."""
    members = materialize(
        documents.select("collapsed", "label", "tld", "is_new", "ns_apex")
    )
    group_counts = members.groupBy("collapsed").agg(
        F.expr("count(DISTINCT label) AS labels"),
        F.expr("count(*) AS domains"),
        F.expr("count(DISTINCT tld) AS tlds"),
        F.expr("count_if(is_new) AS new_domains"),
    )
    top_operators = (
        members.filter("ns_apex != ''")
        .groupBy("collapsed", "ns_apex")
        .count()
        .groupBy("collapsed")
        .agg(
            F.expr("min_by(ns_apex, (-count, ns_apex)) AS top_ns_apex"),
            F.expr("max(count) AS top_ns_domains"),
        )
    )
    return (
        group_counts.filter(f"labels >= {min_labels:d}")
        .join(top_operators, "collapsed", "left")
        .fillna({"top_ns_apex": "", "top_ns_domains": 0})
    )


def triage_new_domains(
    periods: DataFrame, records: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute the days from each domain's addition to a TLD to its first address, first certificate and removal."""
    first_periods = (
        periods.filter("day_before IS NOT NULL")
        .groupBy("tld", "fqdn")
        .agg(
            F.expr("min(run_start) AS added_on"), F.expr("min(day_after) AS removed_on")
        )
    )
    addresses = records.filter(has_type(ADDRESS_TYPES)).selectExpr(
        "apex", "observed_date AS address_day"
    )
    certificates = observations.selectExpr("apex", "observed_date AS certificate_day")
    first_seen_dates = (
        addresses.unionByName(certificates, allowMissingColumns=True)
        .groupBy(F.expr("lower(apex) AS apex"))
        .agg(
            F.expr("min(address_day) AS address_day"),
            F.expr("min(certificate_day) AS certificate_day"),
        )
    )
    return first_periods.join(
        first_seen_dates, F.expr("lower(fqdn) = apex"), "left"
    ).selectExpr(
        *first_periods.columns,
        "datediff(removed_on, added_on) AS lifetime_days",
        "datediff(address_day, added_on) AS days_to_address",
        "datediff(certificate_day, added_on) AS days_to_certificate",
    )


def subdomain_inventory(
    observations: DataFrame, records: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count each domain's subdomains by source (CT, DNS or both), and flag whether the domain is in the corpus."""
    ct_names = filter_non_empty(observations, "apex").selectExpr("apex", "fqdn AS name")
    dns_names = filter_domain_records(records).selectExpr(
        "lower(apex) AS apex", "lower(query_name) AS name"
    )
    subdomains = compare_sets(
        in_ct=ct_names.filter("name != apex"), in_dns=dns_names.filter("name != apex")
    )
    inventory = subdomains.groupBy("apex").agg(
        F.expr("count(*) AS subdomains"),
        F.expr("count_if(NOT in_dns) AS ct_only"),
        F.expr("count_if(NOT in_ct) AS dns_only"),
        F.expr("count_if(in_ct AND in_dns) AS in_both"),
        F.max(label_count("name") - label_count("apex")).alias("max_depth"),
    )
    corpus_domains = documents.selectExpr(
        "lower(fqdn) AS apex", "true AS in_corpus"
    ).distinct()
    return inventory.join(corpus_domains, "apex", "left").fillna({"in_corpus": False})


def consolidate_documents(
    documents: DataFrame,
    ranking: DataFrame,
    ct_summary: DataFrame,
    lifetimes: DataFrame,
    registrations: DataFrame,
) -> DataFrame:
    """Refresh every document's rank, CT name count, DNS lifetime and registration time.

    ``ranking`` must cover a single day, and the other summaries must have one row per apex. The documents are
    shuffled once for all four joins.
    """
    best_ranks = ranking.groupBy("apex").agg(F.expr("min(rank) AS best_rank"))
    summaries = [
        best_ranks,
        ct_summary.select("apex", "ct_names"),
        lifetimes,
        registrations,
    ]
    refreshed = documents
    for summary in summaries:
        refreshed = refreshed.drop(*summary.columns).join(
            summary.withColumnRenamed("apex", "fqdn"), "fqdn", "left"
        )
    return refreshed.fillna({"ct_names": 0}).select(*documents.columns)


def case_files(
    documents: DataFrame,
    ct_summary: DataFrame,
    bands: tuple[str, ...] = ("medium", "high"),
) -> DataFrame:
    """Return the scored documents in the given risk bands, with their brand, DNS and certificate evidence."""
    ct_summary = ct_summary.selectExpr(
        "apex", "ct_names AS names", "ct_first_seen AS first_day"
    )
    risky_documents = documents.filter(F.col("risk_band").isin(*bands))
    return risky_documents.join(
        ct_summary, F.expr("lower(fqdn) = apex"), "left"
    ).selectExpr(
        "tld",
        "fqdn",
        "risk_score",
        "risk_band",
        "brand_matches AS brands",
        "a_records",
        "nameservers",
        "mx_records",
        "coalesce(names, 0) AS ct_names",
        "first_day AS ct_first_seen",
    )
