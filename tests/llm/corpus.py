"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.llm.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table, make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa zu".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    """Generate ``count`` words of text in ten-word sentences."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


def junk(seed: int, count: int = 60) -> str:
    """Generate low-quality text using one of three noise patterns."""
    tokens = words(seed, count)
    return (
        " | ".join(tokens),
        "!! ".join(tokens[:10] * 6).upper(),
        "$$$ ".join(tokens),
    )[seed % 3]


def make_text_df(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return make_df("doc_id BIGINT, text STRING", rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*column_names, "odd.name")}
    )


def write_corpus(output_dir: Path, **tables: list) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_component_min_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
