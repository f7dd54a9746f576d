"""Decode raw Merkle tree leaves from a Certificate Transparency log (RFC 6962)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apexwatch import schemas
from apexwatch.functions.x509 import dns_names
from apexwatch.operators.common import evaluate_once

# 1-based byte positions of the leaf fields. The header is a version and a leaf type, both zero.
# A precertificate has a 32-byte issuer hash before the three-byte length of its DER.
# Both entry types end with a two-byte length followed by that many bytes of extensions.
_HEADER_POS = 1
_TIMESTAMP_POS = 3
_ENTRY_TYPE_POS = 11
_CERTIFICATE_LENGTH_POS = 13
_PRECERTIFICATE_LENGTH_POS = 45
_LENGTH_BYTES = 3

_MAX_TIMESTAMP_MS = 253_402_300_799_999


def _read_uint(start: Column | int, num_bytes: int) -> Column:
    """Read a big-endian unsigned integer from the ``leaf`` column."""
    return F.conv(
        F.hex(F.substr("leaf", F.lit(start), F.lit(num_bytes))), 16, 10
    ).try_cast("bigint")


def _is_signed() -> Column:
    return F.col("entry_type").eqNullSafe("certificate")


def _parse_leaf_fields(leaves: DataFrame) -> DataFrame:
    """Add ``milliseconds``, ``entry_type`` and ``der`` columns. ``der`` is null if the leaf structure is invalid."""
    raw = evaluate_once(leaves, "leaf", F.try_to_binary("leaf_input", F.lit("base64")))
    entry_type = F.get(
        F.lit(["certificate", "precertificate"]),
        _read_uint(_ENTRY_TYPE_POS, 2).cast("int"),
    )
    with_header = raw.withColumns(
        {"milliseconds": _read_uint(_TIMESTAMP_POS, 8), "entry_type": entry_type}
    )

    length_pos = F.when(_is_signed(), _CERTIFICATE_LENGTH_POS).otherwise(
        _PRECERTIFICATE_LENGTH_POS
    )
    der_pos = length_pos + _LENGTH_BYTES
    der_length = _read_uint(length_pos, _LENGTH_BYTES).cast("int")
    extensions_pos = der_pos + der_length
    is_valid = (
        (_read_uint(_HEADER_POS, 2) == 0)
        & F.isnotnull("entry_type")
        & (F.col("milliseconds") <= _MAX_TIMESTAMP_MS)
        & (extensions_pos + 1 + _read_uint(extensions_pos, 2) == F.length("leaf"))
    )
    return with_header.withColumn(
        "der", F.when(is_valid, F.substr("leaf", der_pos, der_length))
    )


def decode_leaves(leaves: DataFrame) -> DataFrame:
    """Replace the Base64 ``leaf_input`` with ``logged_at``, ``entry_type`` and the list of ``dns_names``.

    Leaves that cannot be decoded are kept, with entry type ``malformed`` and null values, so their indexes are not
    mistaken for gaps in the log.
    """
    with_names = evaluate_once(
        _parse_leaf_fields(leaves), "dns_names", dns_names("der", _is_signed())
    )
    return with_names.selectExpr(
        *(name for name in leaves.columns if name != "leaf_input"),
        "timestamp_millis(if(dns_names IS NULL, NULL, milliseconds)) AS logged_at",
        "if(dns_names IS NULL, 'malformed', entry_type) AS entry_type",
        "dns_names",
    )


def explode_leaf_names(leaves: DataFrame) -> DataFrame:
    """Explode each distinct leaf into one row per ``dns_name`` and 1-based ``position`` (null if it has no names)."""
    decoded = decode_leaves(leaves.distinct())
    exploded = decoded.selectExpr(
        "*", "posexplode_outer(dns_names) AS (position, dns_name)"
    ).drop("dns_names")
    return exploded.withColumn("position", F.col("position") + 1)


def to_log_entries(decoded: DataFrame) -> DataFrame:
    """Convert valid decoded leaves to the certificate feed schema, leaving their DNS names unresolved."""
    return (
        decoded.filter("entry_type != 'malformed'")
        .withColumnRenamed("logged_at", "observed_at")
        .withColumn(
            "dns_names",
            F.transform("dns_names", lambda name: F.struct(name.alias("dns_name"))),
        )
        .to(StructType.fromDDL(schemas.CT_CERTIFICATES_SCHEMA))
    )
