"""Read archived raw feeds, stored as one Parquet table per feed in a shared directory."""

from pyspark.sql import DataFrame, SparkSession

from apexwatch import schemas

FEED_SCHEMAS = {
    "dns_measurements": schemas.DNS_MEASUREMENTS,
    "apex_list_lines": schemas.APEX_LIST_LINES,
    "zone_lines": schemas.ZONE_LINES_SCHEMA,
    "ranking_lines": schemas.RANKING_LINES_SCHEMA,
    "registry_lines": schemas.REGISTRY_LINES_SCHEMA,
    "ct_certificates": schemas.CT_CERTIFICATES_SCHEMA,
    "ct_leaves": schemas.CT_LEAVES_SCHEMA,
    "provider_zone_lines": schemas.ZONE_LINES_SCHEMA,
    "zone_events": schemas.ZONE_MESSAGES_SCHEMA,
    "resolver_answers": schemas.RESOLVER_ANSWERS_SCHEMA,
    "ptr_answers": schemas.PTR_ANSWERS_SCHEMA,
    "domain_verdicts": schemas.DOMAIN_VERDICTS_SCHEMA,
    "public_suffixes": schemas.PUBLIC_SUFFIXES_SCHEMA,
    "brand_terms": schemas.BRAND_TERMS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a directory) with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
