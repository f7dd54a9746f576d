"""Column expressions for working with IPv4 addresses as 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from apexwatch.functions.parsing import full_match

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def is_ip4(column: str) -> Column:
    """Check whether a column holds a valid dotted-decimal IPv4 address, without leading zeros or whitespace."""
    return full_match(F.expr(column), rf"{_OCTET}(?:\.{_OCTET}){{3}}")


def ip4_to_number(column: str) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer, or null if it is invalid."""
    octets = [
        f"substring_index(substring_index({column}, '.', {position}), '.', -1)"
        for position in (4, 3, 2, 1)
    ]
    sum_sql = " + ".join(
        f"shiftleft(bigint({octet}), {8 * byte_index})"
        for byte_index, octet in enumerate(octets)
    )
    return F.when(is_ip4(column), F.expr(sum_sql))


def number_to_ip4(column: str) -> Column:
    """Convert an integer IPv4 address to dotted-decimal notation."""
    octets = ", ".join(
        f"string(shiftright({column}, {shift}) & 255)" for shift in (24, 16, 8, 0)
    )
    return F.expr(f"concat_ws('.', {octets})")


def network_start(address: str, prefix_len: str | int) -> Column:
    """Return the network address for an integer IPv4 address and a CIDR prefix length."""
    return F.expr(f"{address} & shiftleft(-1L, 32 - {prefix_len})")
