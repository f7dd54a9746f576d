"""Minimal DER parser for extracting DNS names from X.509 certificates (RFC 5280)."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from apexwatch.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# DER tags and the OID of the Subject Alternative Name extension (2.5.29.17).
_SEQUENCE = 0x30
_EXTENSIONS = 0xA3
_DNS_NAME = 0x82
_SUBJECT_ALT_NAME_OID = bytes([0x55, 0x1D, 0x11])


def _iter_der_elements(der: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield ``(tag, content)`` for each consecutive DER element in a buffer."""
    offset = 0
    while offset < len(der):
        tag, length = der[offset : offset + 2]
        offset += 2
        if length & 0x80:
            num_length_bytes = length & 0x7F
            length = int.from_bytes(der[offset : offset + num_length_bytes])
            offset += num_length_bytes
        if offset + length > len(der):
            raise ValueError("cut element")
        yield tag, der[offset : offset + length]
        offset += length


def _parse_der_sequence(der: bytes) -> list[tuple[int, bytes]]:
    [(tag, content)] = _iter_der_elements(der)
    if tag != _SEQUENCE:
        raise ValueError("not a sequence")
    return list(_iter_der_elements(content))


def read_dns_names(der: bytes | None, signed: bool) -> list[str] | None:
    """Return the DNS names in a signed certificate or a bare TBSCertificate, or None if it is malformed."""
    if not der:
        return None
    try:
        fields = (
            _iter_der_elements(_parse_der_sequence(der)[0][1])
            if signed
            else _parse_der_sequence(der)
        )
        extensions = [
            list(_iter_der_elements(extension))
            for tag, content in fields
            if tag == _EXTENSIONS
            for _, extension in _parse_der_sequence(content)
        ]
        return [
            name.decode("utf-8", "replace")
            for (_, oid), *_, (_, value) in extensions
            if oid == _SUBJECT_ALT_NAME_OID
            for name_tag, name in _parse_der_sequence(value)
            if name_tag == _DNS_NAME
        ]
    except (ValueError, IndexError):
        return None


def _extract_dns_names(certificates: pd.Series, signed: pd.Series) -> pd.Series:
    return pd.Series(map(read_dns_names, certificates, signed), dtype=object)


def dns_names(der: Column | str, signed: Column | str) -> Column:
    """Apply ``read_dns_names`` as a pandas UDF over Arrow batches."""
    return F.pandas_udf(_extract_dns_names, "ARRAY<STRING>")(der, signed)
