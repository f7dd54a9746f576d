"""Exact and fuzzy search over domain documents. Multiple searches run in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from apexwatch.operators.common import top_n_per_group
from apexwatch.scratch import materialize


@dataclass(frozen=True)
class Filter:
    """A document filter. ``terms`` fields must equal or contain their value; ``exists`` fields must be non-empty."""

    terms: Mapping[str, object] = field(default_factory=dict)
    exists: Sequence[str] = ()

    def condition(self, schema: StructType) -> Column:
        predicates = [
            (
                F.array_contains(name, value)
                if isinstance(schema[name].dataType, ArrayType)
                else F.col(name) == value
            )
            for name, value in self.terms.items()
        ]
        return reduce(
            and_,
            predicates + [_has_value(name, schema) for name in self.exists],
            F.lit(True),
        )


def _has_value(name: str, schema: StructType) -> Column:
    match schema[name].dataType:
        case ArrayType() | MapType():
            return F.size(name) > 0
        case StringType():
            return F.col(name) != ""
        case _:
            return F.isnotnull(name)


def filter_documents(
    documents: DataFrame,
    filters: Mapping[str, Filter],
    fields: Sequence[str],
    size: int,
) -> DataFrame:
    """For each named filter, return ``fields`` for its first ``size`` hits by FQDN, along with its total hit count."""
    conditions = {
        name: spec.condition(documents.schema) for name, spec in filters.items()
    }
    matched_filters = F.array(
        *(F.when(condition, F.lit(name)) for name, condition in conditions.items())
    )
    output_cols = list(dict.fromkeys(["tld", "fqdn", *fields]))
    # Apply the OR of all filters first so that the scan can prune partitions and row groups that match none.
    candidates = documents.filter(reduce(or_, conditions.values()))
    hits = materialize(
        candidates.select(
            F.explode(matched_filters).alias("search_name"), *output_cols
        ).dropna(subset="search_name")
    )
    totals = hits.groupBy("search_name").agg(F.expr("count(*) AS total_hits"))
    top_hits = top_n_per_group(hits, ["search_name"], ["fqdn", "tld"], size)
    return top_hits.join(totals, "search_name").select(
        "search_name", "position", "total_hits", *output_cols
    )


def fuzzy_search(
    documents: DataFrame, queries: Sequence[str], max_edits: int = 2, size: int = 50
) -> DataFrame:
    """For each query, return the closest names whose label contains it or is within edit distance ``max_edits``."""
    search_text = F.explode(F.lit(sorted({query.lower() for query in queries})))
    hits = (
        documents.withColumn("search_text", search_text)
        .filter(
            f"contains(label, search_text) OR levenshtein(label, search_text, {max_edits:d}) >= 0"
        )
        .selectExpr(
            "search_text", "tld", "fqdn", "levenshtein(label, search_text) AS distance"
        )
    )
    top_hits = top_n_per_group(hits, ["search_text"], ["distance", "fqdn", "tld"], size)
    return top_hits.select("search_text", "position", "tld", "fqdn", "distance")
