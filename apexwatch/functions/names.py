"""Column expressions for domain names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_dots(name: Column | str) -> Column:
    """Remove trailing dots. Most names have at most one, and dropping a byte is much cheaper than ``rtrim``."""
    name = F.col(name) if isinstance(name, str) else name
    without_last_byte = (
        name.cast("binary").substr(F.lit(1), F.octet_length(name) - 1).cast("string")
    )
    trimmed = F.rtrim(name, F.lit("."))
    return (
        F.when(name.endswith(".."), trimmed)
        .when(name.endswith("."), without_last_byte)
        .otherwise(name)
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a domain name and remove trailing dots."""
    return F.lower(strip_trailing_dots(name))


def first_label(name: Column | str) -> Column:
    return F.substring_index(name, ".", 1)


def last_label(name: Column | str) -> Column:
    return F.substring_index(name, ".", -1)


def label_count(name: Column | str) -> Column:
    return F.octet_length(name) - F.octet_length(F.replace(name, F.lit("."))) + 1


def operator_domain(host: Column | str) -> Column:
    """Return a hostname's last two labels as a proxy for its operator. Single-label hostnames are unchanged."""
    trimmed_host = F.btrim(host, F.lit("."))
    last_two_labels = F.when(
        F.contains(trimmed_host, F.lit(".")), F.substring_index(trimmed_host, ".", -2)
    )
    return F.coalesce(last_two_labels, host)


def strip_outer_digits(label: Column | str) -> Column:
    """Remove leading and trailing digits from a label, so ``shop1`` and ``24shop`` both become ``shop``.

    All-digit labels are unchanged.
    """
    stem = F.regexp_replace(label, r"\A\p{Nd}++|(?<!\p{Nd})\p{Nd}++\z", "")
    return F.coalesce(F.nullif(stem, F.lit("")), label)
