"""Strict parsers for untrusted feed text. Each returns null for invalid input instead of failing the job."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2**31 - 1
UINT32_MAX = 2**32 - 1

_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the end anchor used here rejects a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def parse_unsigned(text: Column, max_value: int) -> Column:
    """Parse ASCII digits as an unsigned integer up to ``max_value``. Signs and whitespace are rejected."""
    value = text.try_cast("bigint")
    return F.when(full_match(text, "[0-9]+") & (value <= max_value), value)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in the form ``2026-05-29``."""
    return F.when(full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid date in the form ``20260529``."""
    iso_text = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(F.length(text) == 8, parse_iso_date(iso_text))


def parse_utc_timestamp(text: Column) -> Column:
    """A real time written as ``2026-05-29T13:05:00Z``."""
    pattern = _ISO_DATE_PATTERN + "T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
    return F.when(full_match(text, pattern), text.try_cast("timestamp"))


def parse_strict_json(text: Column | str, schema_ddl: str) -> Column:
    """Parse exactly one complete JSON object into an array holding one ``schema_ddl`` struct, or return null.

    Spark accepts truncated objects and ignores trailing content. To detect both, the input is wrapped in an
    array that ends with a sentinel, which the parser must reach. The sentinel is a hash of the input, so the
    input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"end_mark":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json,
        f"ARRAY<STRUCT<{schema_ddl}, end_mark STRING>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(values: Column) -> Column:
        is_valid = (
            (F.size(values) == 2)
            & (F.get(values, 1)["end_mark"] == sentinel)
            & F.get(values, 0).isNotNull()
        )
        return F.when(is_valid, F.array(F.get(values, 0).dropFields("end_mark")))

    # Bind the result through a higher-order function so the JSON is not re-parsed on every reference.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def decode_line(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and trimming surrounding whitespace."""
    text = F.make_valid_utf8(raw_bytes.cast("string"))
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL literals. Long lists reach the JVM much faster as a single string."""
    # Spark concatenates adjacent literals, so splitting after "$" prevents variable substitution of "${x}".
    escapes = str.maketrans({"\\": r"\\", "'": r"\'", "$": "$' '"})
    return ", ".join(f"'{value.translate(escapes)}'" for value in values)
