"""Parse and compare daily domain popularity rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apexwatch.functions.names import normalize_name, strip_trailing_dots
from apexwatch.functions.parsing import UINT32_MAX, parse_unsigned
from apexwatch.operators.common import evaluate_once, filter_latest_day
from apexwatch.operators.suffixes import SuffixList
from apexwatch.scratch import materialize

TOP_DOMAINS = 10_000

_TRIM_CHARS = r"' \t\r'"
_VALID_LINE_CONDITION = "rank > 0 AND domain != '' AND instr(line, ',') > 0 AND substring_index(line, ',', 2) = line"


def _split_ranking_lines(lines: DataFrame) -> DataFrame:
    with_raw_rank = lines.selectExpr(
        "*", f"btrim(substring_index(line, ',', 1), {_TRIM_CHARS}) AS rank"
    )
    with_rank = evaluate_once(
        with_raw_rank,
        "rank",
        F.coalesce(parse_unsigned(F.col("rank"), UINT32_MAX), F.lit(0)),
    )
    return evaluate_once(
        with_rank,
        "domain",
        F.expr(f"btrim(substring_index(line, ',', -1), {_TRIM_CHARS})"),
    )


def parse_ranking(lines: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Parse ``rank,domain`` lines into distinct daily entries with their apex. Quotes are treated as literal text."""
    entries = (
        _split_ranking_lines(lines)
        .filter(_VALID_LINE_CONDITION)
        .select("observed_date", "rank", "domain")
        .distinct()
    )
    return suffixes.with_apex(entries, strip_trailing_dots("domain"))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not parse as a positive rank and a domain, such as headers and blank lines."""
    return (
        _split_ranking_lines(lines)
        .filter(f"NOT ({_VALID_LINE_CONDITION})")
        .select(*lines.columns)
    )


def get_top_domains(ranking: DataFrame, top_n: int = TOP_DOMAINS) -> DataFrame:
    """Return the ``top_n`` entries of the latest ranking, numbered consecutively."""
    top_domains = filter_latest_day(ranking).orderBy("rank", "domain").limit(top_n)
    position = F.row_number().over(
        Window.partitionBy("observed_date").orderBy("rank", "domain")
    )
    return top_domains.select(
        position.alias("position"), "rank", "domain", "apex", "observed_date"
    )


def get_lookup_targets(ranking: DataFrame, top_n: int = TOP_DOMAINS) -> DataFrame:
    """Return the distinct names to resolve from the latest ranking's ``top_n`` entries, each with its best rank."""
    top_domains = get_top_domains(ranking, top_n)
    return top_domains.groupBy(
        normalize_name("domain").alias("fqdn"), "observed_date"
    ).agg(F.expr("min(rank) AS rank"))


def find_ranking_movers(ranking: DataFrame) -> DataFrame:
    """Find domains that entered, left, or at least halved or doubled their rank since the previous ranking.

    Each entry is emitted twice: as the current rank for its own date and as the previous rank for the next
    ranking date. A single aggregation therefore also finds domains present on only one of the two dates.
    """
    best_ranks = materialize(
        ranking.groupBy(F.expr("lower(apex) AS apex"), "observed_date").agg(
            F.expr("min(rank) AS rank")
        )
    )
    dates = sorted(
        day for [day] in best_ranks.select("observed_date").distinct().collect()
    )
    date_array = F.lit(dates).cast("array<date>")
    indexed = best_ranks.filter("apex != ''").withColumn(
        "place", F.array_position(date_array, F.col("observed_date"))
    )
    rank_pairs = (
        indexed.selectExpr(
            "apex",
            "stack(2, place, rank, NULL, place + 1, NULL, rank) AS (place, now, before)",
        )
        .groupBy("apex", F.expr("int(place) AS place"))
        .agg(F.expr("min(now) AS rank"), F.expr("min(before) AS previous_rank"))
        .filter(F.col("place").between(2, len(dates)))
    )
    movement = """CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
                       WHEN 2 * rank <= previous_rank THEN 'rose' WHEN rank >= 2 * previous_rank THEN 'fell' END"""
    return rank_pairs.select(
        F.element_at(date_array, F.col("place")).alias("observed_date"),
        "apex",
        F.element_at(date_array, F.col("place") - 1).alias("previous_date"),
        "rank",
        "previous_rank",
        F.expr(movement).alias("movement"),
    ).filter("movement IS NOT NULL")
