"""Build and update domain documents: one wide row per TLD and FQDN, enriched column by column."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from apexwatch import schemas
from apexwatch.functions.names import strip_outer_digits, last_label
from apexwatch.functions.parsing import decode_line
from apexwatch.operators.common import filter_non_empty, filter_snapshot
from apexwatch.operators.profiles import PROFILE_FIELDS, aggregate_profiles
from apexwatch.operators.records import BASES

# Default SQL expressions for fields that no job has populated yet. Unlisted fields default to null.
DEFAULTS = {
    "snapshot_date": "index_date",
    "is_new": "false",
    "a_records": "array()",
    "aaaa_records": "array()",
    "nameservers": "array()",
    "mx_records": "array()",
    "ns_apex": "''",
    "ns_ttl": "0",
    "has_dnssec": "false",
    "record_count": "0",
    "risk_score": "0",
    "risk_band": "'clean'",
    "signals": "map()",
    "categories": "array()",
    "brand_matches": "array()",
}
NAME_FEATURES = (
    "fqdn_reversed",
    "sld",
    "label",
    "collapsed",
    "label_len",
    "hyphen_count",
    "digit_count",
    "alpha_count",
    "has_year_token",
    "vowel_ratio",
    "digit_ratio",
)


def parse_listed_names(lines: DataFrame) -> DataFrame:
    """Parse domain names from the raw line bytes of ccTLD lists, repairing encoding and dropping blank lines."""
    names = lines.select(
        decode_line(F.col("line")).alias("apex"),
        "tld",
        F.expr("list_date AS snapshot_date"),
    )
    return filter_non_empty(names, "apex")


def with_name_features(names: DataFrame) -> DataFrame:
    """Add lexical features derived from ``fqdn`` and ``tld``. All counts use the lowercased first label."""
    with_labels = names.selectExpr(
        "*",
        r"array_join(reverse(split(fqdn, '\\.')), '.') AS fqdn_reversed",
        "if(endswith(fqdn, '.' || tld), substr(fqdn, 1, length(fqdn) - length(tld) - 1), fqdn) AS sld",
        "lower(substring_index(fqdn, '.', 1)) AS label",
    ).withColumn("collapsed", strip_outer_digits("label"))
    with_counts = with_labels.selectExpr(
        "*",
        "length(label) AS label_len",
        "octet_length(label) - octet_length(replace(label, '-')) AS hyphen_count",
        r"length(regexp_replace(label, '\\P{Nd}+', '')) AS digit_count",
        r"length(regexp_replace(label, '\\P{L}+', '')) AS alpha_count",
        r"label RLIKE '(19|20)\\p{Nd}{2}' AS has_year_token",
    )
    return with_counts.selectExpr(
        "*",
        "bround(length(regexp_replace(label, '[^aeiou]+', '')) / greatest(label_len, 1), 4) AS vowel_ratio",
        "bround(digit_count / greatest(label_len, 1), 4) AS digit_ratio",
    )


def build_documents(names: DataFrame) -> DataFrame:
    """Build documents from rows with at least ``tld``, ``fqdn``, ``feed`` and ``index_date``, filling in defaults."""
    with_features = with_name_features(names)
    existing_columns = set(with_features.columns)

    def build_field_expr(field: StructField) -> str:
        default = f"CAST({DEFAULTS.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        if field.name not in existing_columns:
            return f"{default} AS {field.name}"
        return (
            f"coalesce({field.name}, {default}) AS {field.name}"
            if field.name in DEFAULTS
            else field.name
        )

    return with_features.selectExpr(
        *map(build_field_expr, StructType.fromDDL(schemas.DOCUMENTS_SCHEMA))
    )


def _is_document_of_apex() -> Column:
    """Return the document-to-apex join condition, which excludes names listed under a TLD other than their own."""
    return F.expr("fqdn = apex AND tld = substring_index(fqdn, '.', -1)")


def update_documents(
    documents: DataFrame, updates: DataFrame, condition: str = "true"
) -> DataFrame:
    """Overwrite document fields from the update with a matching ``apex``, even if the new values are empty.

    No documents are inserted or deleted. ``updates`` must have at most one row per apex. ``condition`` is a SQL
    predicate that refers to the update's columns with the prefix ``updated_``.
    """
    update_columns = [name for name in updates.columns if name != "apex"]
    prefixed_updates = updates.withColumnsRenamed(
        {name: f"updated_{name}" for name in update_columns}
    )
    return documents.join(
        prefixed_updates, _is_document_of_apex() & F.expr(condition), "left"
    ).selectExpr(
        *(
            (
                f"if(apex IS NULL, {name}, updated_{name}) AS {name}"
                if name in update_columns
                else name
            )
            for name in documents.columns
        )
    )


def enrich_from_profiles(
    documents: DataFrame, profiles: DataFrame, day: date, basis: str
) -> DataFrame:
    """Overwrite the DNS fields with the profiles for one day and basis, and record that day and basis.

    Documents already enriched from a later day, or from a more complete basis on the same day, are left unchanged.
    This makes the result independent of the order in which days are run, retried or backfilled.
    """
    audit_columns = {
        "snapshot_date": F.lit(day),
        "enriched_on": F.lit(day),
        "basis": F.lit(basis),
    }
    not_stale = """enriched_on IS NULL OR enriched_on < updated_enriched_on
                   OR enriched_on = updated_enriched_on AND basis <= updated_basis"""
    return update_documents(
        documents,
        profiles.select("apex", *PROFILE_FIELDS).withColumns(audit_columns),
        not_stale,
    )


def enrich_from_records(
    documents: DataFrame, records: DataFrame, day: date
) -> DataFrame:
    """Enrich documents with profiles aggregated from one day's history records, for each basis."""
    for basis in BASES:
        snapshot = filter_snapshot(records, observed_date=day, basis=basis)
        documents = enrich_from_profiles(
            documents, aggregate_profiles(snapshot, ["apex"]), day, basis
        )
    return documents


def with_document_flag(
    df: DataFrame, documents: DataFrame, flag_col: str = "updated"
) -> DataFrame:
    """Add a boolean column indicating whether each row's ``apex`` has a document."""
    known_apexes = documents.filter(F.col("tld") == last_label("fqdn")).selectExpr(
        "fqdn AS apex", f"true AS {flag_col}"
    )
    return df.join(known_apexes, "apex", "left").fillna(False, subset=[flag_col])


def enrichment_coverage(
    profiles: DataFrame, documents: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the profiles that match a document and those that are skipped, per TLD."""
    return (
        with_document_flag(profiles, documents)
        .groupBy(*group_cols, last_label("apex").alias("tld"))
        .agg(
            F.expr("count(*) AS profiles"),
            F.expr("count_if(updated) AS updated"),
            F.expr("count_if(NOT updated) AS skipped"),
        )
    )
