"""Detect domain names that impersonate protected brands.

To avoid a cross join, names and brand terms are joined on short n-grams. The work per name does not grow
with the brand list, and only terms that share an n-gram with the name are compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.unicode_labels import PUNYCODE_PREFIX, label_forms
from apexwatch.operators.common import evaluate_once
from apexwatch.operators.joins import lookup_join
from apexwatch.scratch import materialize

MATCH_KINDS = ("exact", "contains", "typo")
NGRAM_SIZE = 3
MIN_TYPO_TERM_LENGTH = 2 * NGRAM_SIZE

_FIRST_NGRAM = f"substr(binary(term), 1, {NGRAM_SIZE})"
_LAST_NGRAM = f"substr(binary(term), -{NGRAM_SIZE})"


def _find_candidate_matches(
    df: DataFrame, text_col: str, brand_terms: DataFrame, *ngram_exprs: str
) -> DataFrame:
    """Join each row to every ``brand`` and lowercased ``term`` with one of its ``ngram_exprs`` in ``text_col``.

    N-grams use bytes rather than characters, because a byte offset can be accessed without scanning the string.
    Shorter n-grams are generated only if a term is that short.
    """
    terms = brand_terms.selectExpr("brand", "lower(term) AS term").filter("term != ''")
    term_ngrams = terms.selectExpr(
        "*", f"explode(array({', '.join(ngram_exprs)})) AS fragment"
    ).distinct()
    sizes = {
        size
        for [size] in terms.selectExpr(f"least(octet_length(term), {NGRAM_SIZE})")
        .distinct()
        .collect()
    }
    substr_exprs = ", ".join(
        f"substr(bytes, start, {size})" for size in sorted(sizes or {NGRAM_SIZE})
    )
    encoded = evaluate_once(
        evaluate_once(df, text_col, text_col), "bytes", F.col(text_col).cast("binary")
    )
    with_offsets = encoded.selectExpr(
        "*", "explode(sequence(1, length(bytes))) AS start"
    )
    text_ngrams = with_offsets.selectExpr(
        *df.columns, f"explode(array({substr_exprs})) AS fragment"
    )
    return lookup_join(text_ngrams, materialize(term_ngrams), ["fragment"]).drop(
        "fragment"
    )


def _exclude_official_domains(
    matches: DataFrame, domain_expr: str, brand_terms: DataFrame
) -> DataFrame:
    official_domains = brand_terms.selectExpr(
        "brand AS owner", "lower(official_apex) AS official_apex"
    )
    return matches.join(
        official_domains,
        F.expr(f"brand = owner AND {domain_expr} = official_apex"),
        "left_anti",
    )


def match_contained_terms(
    df: DataFrame, text_col: str, brand_terms: DataFrame
) -> DataFrame:
    """Join each row to every ``brand`` and lowercased ``term`` contained in ``text_col``. May return duplicates."""
    return _find_candidate_matches(df, text_col, brand_terms, _FIRST_NGRAM).filter(
        f"contains({text_col}, term)"
    )


def match_brands(documents: DataFrame, brand_terms: DataFrame) -> DataFrame:
    """Return the best match (exact, substring or typo) between each document's label and each brand's terms.

    A single edit leaves the first or last n-gram of a long enough term intact, so joining on both finds
    every typo. A brand's official domains are excluded from its matches.
    """
    match_kind = F.expr(
        f"""CASE WHEN label = term THEN 0 WHEN contains(label, term) THEN 1
                 WHEN length(term) >= {MIN_TYPO_TERM_LENGTH} AND levenshtein(label, term, 1) = 1 THEN 2 END"""
    )
    labels = documents.select("tld", "fqdn", "label")
    candidates = _find_candidate_matches(
        labels, "label", brand_terms, _FIRST_NGRAM, _LAST_NGRAM
    )
    matches = candidates.withColumn("kind", match_kind).filter("kind IS NOT NULL")
    return (
        _exclude_official_domains(matches, "lower(fqdn)", brand_terms)
        .groupBy("tld", "fqdn", "brand")
        .agg(
            F.lit(list(MATCH_KINDS))[F.min("kind")].alias("match_kind"),
            F.expr("min((kind, term)).term AS term"),
        )
    )


def find_accented_lookalikes(documents: DataFrame, brand_terms: DataFrame) -> DataFrame:
    """Find internationalized labels that contain a brand term only after their accents are stripped."""
    idn_labels = evaluate_once(
        documents.select("tld", "fqdn", "label"), "label", "label"
    ).filter(
        f"startswith(label, '{PUNYCODE_PREFIX}') OR octet_length(label) > length(label)"
    )
    decoded = (
        evaluate_once(idn_labels, "forms", label_forms("label"))
        .select("tld", "fqdn", "forms.*")
        .filter("plain_label != unicode_label")
    )
    return (
        match_contained_terms(decoded, "plain_label", brand_terms)
        .filter("NOT contains(unicode_label, term)")
        .groupBy("tld", "fqdn", "brand", "unicode_label", "plain_label")
        .agg(F.expr("min(term) AS term"))
    )


def certificate_alerts(observations: DataFrame, brand_terms: DataFrame) -> DataFrame:
    """Return the first-seen time and log entry count for each certificate name and matching brand.

    A name matches if it contains one of the brand's terms and is outside that brand's official domains.
    """
    names = observations.select(
        "fqdn", "apex", "ct_log_source", "cert_index", "observed_at"
    )
    return (
        _exclude_official_domains(
            match_contained_terms(names, "fqdn", brand_terms), "apex", brand_terms
        )
        .groupBy("fqdn", "brand", "apex")
        .agg(
            F.expr("min(observed_at) AS first_seen_at"),
            F.expr("count(DISTINCT ct_log_source, cert_index) AS entries"),
        )
    )


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Combine alerts that were raised from different log entries."""
    return alerts.groupBy("fqdn", "brand", "apex").agg(
        F.expr("min(first_seen_at) AS first_seen_at"), F.expr("sum(entries) AS entries")
    )
