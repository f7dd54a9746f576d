"""Track feed publication dates, coverage and row volumes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apexwatch.operators.common import latest_by_key

LOOKBACK_DAYS = 7


def window_start(target_date: date, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the first date in the lookback window ending on ``target_date``."""
    return target_date - timedelta(lookback_days - 1)


def count_publications(measurements: DataFrame, list_lines: DataFrame) -> DataFrame:
    """Count raw rows per feed, source and publication date."""
    dns_rows = measurements.selectExpr("basis AS feed", "source", "data_date")
    list_rows = list_lines.selectExpr(
        "'list' AS feed", "tld AS source", "list_date AS data_date"
    )
    return (
        dns_rows.unionByName(list_rows)
        .groupBy("feed", "source", "data_date")
        .agg(F.expr("count(*) AS row_count"))
    )


def get_latest_publications_as_of(
    publications: DataFrame,
    start_date: date,
    end_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """For each run date in the inclusive range, return each source's latest publication in the lookback window."""
    candidates = publications.withColumn(
        "target_date",
        F.expr(
            f"explode(sequence(data_date, date_add(data_date, {lookback_days - 1:d})))"
        ),
    ).filter(F.col("target_date").between(start_date, end_date))
    keys = ["target_date", "feed", "source"]
    return latest_by_key(candidates, keys, ["data_date"]).selectExpr(
        *keys, "data_date", "datediff(target_date, data_date) AS age_days", "row_count"
    )


def summarize_coverage(
    publications: DataFrame, target_date: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize each source's publications and whether a run for ``target_date`` would find data to load.

    Country lists are included only for the target month and the two before it. Older lists are discontinued.
    """
    target_month = F.trunc(F.lit(target_date), "month")
    is_recent = F.trunc("data_date", "month").between(
        F.add_months(target_month, -2), target_month
    )
    return (
        publications.filter(F.expr("feed != 'list'") | is_recent)
        .groupBy("feed", "source")
        .agg(
            F.expr("max(data_date) AS latest_date"),
            F.expr("count(*) AS days"),
            F.expr("sum(row_count) AS row_count"),
            F.bool_or(
                F.col("data_date").between(
                    window_start(target_date, lookback_days), target_date
                )
            ).alias("loadable"),
        )
    )


def check_volumes(
    publications: DataFrame, window_size: int = 7, threshold_ratio: float = 1.5
) -> DataFrame:
    """Compare each publication's row count with the median of its source's previous ``window_size`` publications.

    Truncated downloads and duplicated files load without errors, so the only sign of them is a row count that
    differs from the median by a factor of at least ``threshold_ratio``.
    """
    trailing_window = (
        Window.partitionBy("feed", "source")
        .orderBy("data_date")
        .rowsBetween(-window_size, -1)
    )
    row_count = F.col("row_count")
    median_count = F.col("usual_rows")
    volume_status = (
        F.when(median_count.isNull(), "first")
        .when(row_count * threshold_ratio <= median_count, "drop")
        .when(row_count >= median_count * threshold_ratio, "surge")
        .otherwise("normal")
    )
    return publications.withColumn(
        "usual_rows", F.percentile(row_count, 0.5).over(trailing_window)
    ).withColumn("volume", volume_status)
