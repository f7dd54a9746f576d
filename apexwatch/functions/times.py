"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DATE_PARTITION_COLUMNS = ("year", "month", "day")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Adding an interval would use local wall-clock time instead."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def date_partition_columns(date_col: str) -> dict[str, Column]:
    """Derive the partition columns for the ``year=2026/month=05/day=29`` layout from a date column.

    Month and day use an array lookup, since formatting and splitting each date costs more than reading the row.
    """
    year_sql = f"string(year({date_col}))"
    padded_literals = ", ".join(f"'{number:02d}'" for number in range(32))
    return {
        "year": F.expr(
            f"if(year({date_col}) < 1000, lpad({year_sql}, 4, '0'), {year_sql})"
        ),
        "month": F.expr(f"get(array({padded_literals}), month({date_col}))"),
        "day": F.expr(f"get(array({padded_literals}), day({date_col}))"),
    }
