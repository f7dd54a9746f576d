"""Detect DNS misconfigurations that expose a domain to takeover or email spoofing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.names import normalize_name, last_label
from apexwatch.operators.common import filter_non_empty
from apexwatch.operators.joins import broadcast_if_small, salted_join, skew_join
from apexwatch.operators.records import filter_domain_records, with_current_flag
from apexwatch.operators.suffixes import SuffixList
from apexwatch.scratch import materialize

DEPENDENCY_TYPES = ("NS", "MX", "CNAME")

# SPF result for unlisted senders, keyed by the qualifier of the "all" mechanism (RFC 7208).
SPF_POLICIES = {"-": "fail", "~": "softfail", "?": "neutral", "+": "pass", "": "pass"}


def find_dangling_dependencies(
    records: DataFrame,
    zone_names: DataFrame,
    resolving_domains: DataFrame,
    suffixes: SuffixList,
) -> DataFrame:
    """Find NS, MX and CNAME targets whose apex domain is missing from its TLD's zone.

    Domain lists omit some live domains, so only TLDs in ``zone_names`` (the ``tld`` and ``fqdn`` of complete zones)
    are checked. ``is_current`` marks dependencies seen on the latest day on which the dependent domain had any.
    ``still_resolves`` marks targets whose ``apex`` is in ``resolving_domains`` and is therefore still registered.
    ``claimable`` marks current targets that do not resolve: registering one allows takeover of the dependent domain.
    """
    dependencies = materialize(
        filter_domain_records(records, DEPENDENCY_TYPES)
        .groupBy(
            F.expr("lower(apex) AS apex"),
            "query_type",
            F.expr("lower(response) AS target"),
        )
        .agg(
            F.expr("min(observed_date) AS first_seen"),
            F.expr("max(observed_date) AS last_seen"),
        )
    )
    with_target_apex = suffixes.with_apex(
        with_current_flag(dependencies), "target", "fqdn"
    )
    external = filter_non_empty(with_target_apex, "fqdn").filter("fqdn != apex")
    zone_tlds = broadcast_if_small(zone_names.select("tld").distinct())
    candidates = materialize(
        skew_join(
            external.withColumn("tld", last_label("fqdn")),
            zone_tlds,
            ["tld"],
            "left_semi",
        )
    )
    dangling = materialize(
        salted_join(candidates, zone_names, ["fqdn", "tld"], "left_anti")
    )
    resolving_lookup = resolving_domains.selectExpr(
        "apex AS fqdn", "true AS answered"
    ).distinct()
    return salted_join(dangling, resolving_lookup, ["fqdn"], "left").selectExpr(
        *(
            "apex",
            "query_type",
            "target",
            "fqdn AS target_apex",
            "first_seen",
            "last_seen",
            "is_current",
        ),
        "answered IS NOT NULL AS still_resolves",
        "is_current AND answered IS NULL AS claimable",
    )


def _apex_records(records: DataFrame) -> DataFrame:
    """Return apex-level records, excluding subdomains, with ``apex`` lowercased."""
    return (
        filter_domain_records(records)
        .filter("query_name = apex")
        .withColumn("apex", F.lower("apex"))
    )


def mail_policies(records: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return each domain's SPF policy as of its latest TXT query date, and whether its mail is spoofable.

    Unanswered queries produce no record, so queries are read from the raw ``measurements``. If TXT was never
    queried, the policy is ``unknown`` and ``spoofable`` is null; if MX was never queried, ``takes_mail`` is null.
    Receivers treat multiple distinct SPF records as an error, so conflicting records give no protection.
    """
    normalized_txt = """lower(btrim(replace(response, '" "'), '"'))"""
    answers = _apex_records(records).selectExpr(
        *("apex", "observed_date", "query_type", "true AS answered"),
        f"if(query_type = 'TXT' AND {normalized_txt} RLIKE '^v=spf1( |$)', {normalized_txt}, NULL) AS spf",
    )
    queries = measurements.filter("query_type IN ('TXT', 'MX')").select(
        normalize_name("query_name"),
        "data_date",
        "query_type",
        F.lit(False),
        F.lit(None),
    )
    daily_results = (
        answers.union(queries)
        .groupBy("apex", "observed_date", "query_type")
        .agg(
            *map(
                F.expr,
                (
                    "bool_or(answered) AS answered",
                    "min(spf) AS spf",
                    "min(spf) != max(spf) AS conflicting",
                ),
            )
        )
    )
    latest = (
        daily_results.groupBy("apex")
        .agg(
            F.expr("bool_or(answered) AS is_domain"),
            F.expr(
                "max(if(query_type = 'TXT', struct(observed_date, spf, conflicting), NULL)) AS text"
            ),
            F.expr(
                "max(if(query_type = 'MX', struct(observed_date, answered), NULL)).answered AS takes_mail"
            ),
        )
        .filter("is_domain")
        .select("apex", "takes_mail", "text.*")
    )
    policy = F.when(F.isnull("observed_date"), "unknown").when(F.isnull("spf"), "none")
    policy = policy.when(F.col("conflicting"), "conflicting")
    all_mechanism = F.regexp_extract("spf", r" ([-~?+]?all)(?: |$)", 1)
    for qualifier, policy_name in SPF_POLICIES.items():
        policy = policy.when(all_mechanism == f"{qualifier}all", policy_name)
    policy = policy.when(F.col("spf").contains(" redirect="), "redirect").otherwise(
        "neutral"
    )
    spoofable = F.expr(
        "nullif(spf_policy, 'unknown') NOT IN ('fail', 'softfail', 'redirect')"
    )
    domain_policies = latest.select(
        "apex", "observed_date", "takes_mail", policy.alias("spf_policy")
    )
    return domain_policies.withColumn("spoofable", spoofable)


def find_broken_dnssec(records: DataFrame) -> DataFrame:
    """Find domains with an incomplete DNSSEC chain of trust, with the date range, day count and current status.

    A DS without a DNSKEY (``missing_key``) makes validating resolvers reject the domain. A DNSKEY without a DS
    (``unanchored``) provides no protection.
    """
    daily_status = (
        _apex_records(records)
        .groupBy("apex", "observed_date")
        .agg(
            F.expr("bool_or(query_type = 'DS') AS anchored"),
            F.expr("bool_or(query_type = 'DNSKEY') AS keyed"),
        )
    )
    problem = "CASE WHEN anchored AND NOT keyed THEN 'missing_key' WHEN keyed AND NOT anchored THEN 'unanchored' END"
    return (
        daily_status.groupBy("apex", F.expr(f"{problem} AS problem"))
        .agg(
            F.expr("min(observed_date) AS first_seen"),
            F.expr("max(observed_date) AS last_seen"),
            F.expr("count(*) AS days"),
        )
        .withColumn(
            "is_current", F.expr("last_seen = max(last_seen) OVER (PARTITION BY apex)")
        )
        .filter("problem IS NOT NULL")
    )
