"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. Each distinct vector is assigned to the cell of its nearest pivot, and
cells are split into bounded-size blocks, each with its own cover tree. Traversing a tree of the cells finds the
pairs of cells that may contain similar vectors. Each candidate block pair (a tile) is then traversed in one task.

Vectors within half the threshold angle of a pivot form its core. They are all linked to each other, so their links
are counted by aggregation without pairwise comparisons, and they are compared only with nearby blocks. A large
cluster of near-duplicates therefore takes linear time.

Further pruning depends on the data: if vectors are spread uniformly over many dimensions, every pair of cells is a
candidate and the cost is quadratic in the number of vectors.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.llm.cover_tree import (
    EPSILON,
    CoverTrees,
    angle,
    build_cover_tree,
    normalize_vectors,
)
from apexwatch.llm.frames import hash_sample, assign_component_ids
from apexwatch.llm.text import list_array
from apexwatch.operators.components import min_component_labels
from apexwatch.operators.joins import lookup_join
from apexwatch.scratch import materialize

MIN_COSINE = 0.95
BLOCK_VECTORS = 4096
MAX_CELLS = 1024

_USABLE = (
    "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
)

_IN_ONE_CORE = "block.core AND other.core AND block.cell = other.cell"

_TILES_PER_TASK = 16


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_vectors: int = BLOCK_VECTORS,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns each ``vec_id`` with its link count ``n_links``, the smallest ID in its component as ``component_id``,
    and a ``kept`` flag marking that representative. Two vectors are linked if their double-precision cosine
    similarity is at least ``min_cosine`` (inclusive). At most ``max_cells`` vectors are sampled as pivots.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, has no links. Embeddings
    of different lengths are never linked. Duplicate IDs resolve to the greatest valid embedding, and rows with a
    null ID are dropped. Empty input returns no rows. Other columns are ignored.
    """
    vectors_by_id, points = _distinct_vectors(vectors)
    trees, tiles = _partition_points(
        points, angle(min_cosine), block_vectors, max_cells
    )
    schema = "point LONG, links LONG, root LONG"
    tile_links = _traverse(
        trees, tiles.filter(~F.expr(_IN_ONE_CORE)), _count_links, schema, min_cosine
    )
    links = materialize(tile_links.unionByName(_count_core_links(trees)))
    components = assign_component_ids(
        links.selectExpr("root AS a", "point AS b").distinct()
    ).withColumnRenamed("node", "point")
    duplicates = points.filter("copies > 1")
    counts = links.select("point", "links").union(
        duplicates.selectExpr("point", "copies - 1")
    )
    stats = materialize(
        counts.groupBy("point")
        .agg(F.sum("links").alias("n_links"))
        .join(components, "point", "left")
    )

    members = lookup_join(
        vectors_by_id, duplicates.select("embedding", "point"), ["embedding"], "left"
    )
    return (
        lookup_join(
            members.selectExpr("vec_id", "coalesce(point, vec_id) AS point"),
            stats,
            ["point"],
            "left",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, point) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def find_similar_pairs(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_vectors: int = BLOCK_VECTORS,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Return the pairs linked by ``cluster_embeddings`` as ``a`` < ``b`` with their ``cosine`` similarity.

    Identical vectors are represented by their smallest ID.
    """
    trees, tiles = _partition_points(
        _distinct_vectors(vectors)[1], angle(min_cosine), block_vectors, max_cells
    )
    return _traverse(
        trees, tiles, _list_links, "a LONG, b LONG, cosine DOUBLE", min_cosine
    )


def _distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate vectors by ID, then by embedding, and return both results.

    The first has each ID's valid ``embedding``, or null. The second has each distinct valid embedding with its
    smallest ID as ``point`` and its count as ``copies``.
    """
    valid = F.expr(f"max(if({_USABLE}, embedding, NULL)) AS embedding")
    by_id = materialize(
        vectors.select("vec_id", "embedding")
        .filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(valid)
    )
    by_embedding = by_id.filter("embedding IS NOT NULL").groupBy("embedding")
    return by_id, materialize(
        by_embedding.agg(
            F.expr("bigint(min(vec_id)) AS point"), F.expr("count(*) AS copies")
        )
    )


def _partition_points(
    points: DataFrame, max_angle: float, block_vectors: int, max_cells: int
) -> tuple[DataFrame, DataFrame]:
    """Partition points into blocks and return their cover trees and the tiles to traverse.

    Each point gets a ``block``, plus its position (``place``) and ``level`` in that block's tree. Tiles pair each
    ``block`` with every ``other`` block that may be within ``max_angle`` of it, including itself.
    """
    pivots = _choose_pivots(
        points, min(math.ceil(points.count() / block_vectors), max_cells), max_angle
    )
    assigned = _assign_blocks(points, pivots, max_angle, block_vectors)
    block_points = assigned.select("block", *points.columns)
    schema = block_points.selectExpr(
        "*", "0L AS place", "0L AS level"
    ).schema.toNullable()
    trees = materialize(
        block_points.groupBy("block").applyInArrow(_build_block_tree, schema)
    )
    blocks = materialize(
        assigned.withColumn("pivot", F.explode_outer("near"))
        .groupBy("block", "cell", "dimensions")
        .agg(F.max("extent").alias("extent"), F.collect_set("pivot").alias("near"))
    )

    non_core = blocks.filter("NOT block.core")
    others = blocks.selectExpr("block other", "cell other_cell", "dimensions")
    cell_pairs = _candidate_cell_pairs(
        pivots, dict(non_core.groupBy("cell").max("extent").collect()), max_angle
    )
    non_core_pairs = non_core.join(
        points.sparkSession.createDataFrame(cell_pairs), "cell"
    ).join(others.filter("NOT other.core"), ["other_cell", "dimensions"])
    core_pairs = blocks.withColumn("other_cell", F.explode("near")).join(
        others.filter("other.core"), ["other_cell", "dimensions"]
    )
    symmetric_core_pairs = core_pairs.selectExpr(
        "stack(2, block, other, other, block)"
    ).distinct()
    return trees, materialize(
        non_core_pairs.select("block", "other").union(symmetric_core_pairs)
    )


def _choose_pivots(points: DataFrame, max_pivots: int, max_angle: float) -> np.ndarray:
    """Sample up to ``max_pivots`` pivots more than ``max_angle`` apart, so that near-duplicates share a pivot."""
    sample = hash_sample(points, "point", max_pivots).toArrow()["embedding"]
    if not len(sample):
        return np.ones((1, 1))
    candidates = normalize_vectors(_to_matrix(sample))
    return candidates[
        ~np.tril(angle(candidates @ candidates.T) <= max_angle, -1).any(axis=1)
    ]


def _assign_blocks(
    points: DataFrame, pivots: np.ndarray, max_angle: float, block_vectors: int
) -> DataFrame:
    """Add each point's ``block``, angle to its pivot (``extent``) and cells whose cores it may link to (``near``)."""

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        angles = angle(
            _to_matrix(embeddings, pivots.shape[1], normalize=True) @ pivots.T
        )
        is_near = angles <= 1.5 * max_angle + EPSILON
        fields = [
            angles.argmin(axis=1),
            angles.min(axis=1),
            list_array(np.nonzero(is_near)[1], is_near.sum(axis=1)),
        ]
        return pa.StructArray.from_arrays(fields, ["cell", "extent", "near"])

    location = F.arrow_udf(assign_cells, "cell LONG, extent DOUBLE, near ARRAY<LONG>")(
        "embedding"
    )
    assigned = materialize(
        points.withColumn("location", location)
        .selectExpr(*points.columns, "location.*", "size(embedding) AS dimensions")
        .withColumn("core", F.col("extent") <= float(max_angle / 2 - EPSILON))
    )
    keys = ["cell", "dimensions", "core"]
    block_counts = materialize(
        assigned.groupBy(*keys).agg(
            F.ceil(F.count("*") / (1.5 * block_vectors)).alias("parts")
        )
    )
    block = F.struct(*keys, F.expr("pmod(xxhash64(point), parts) AS part"))
    return lookup_join(assigned, block_counts, keys).withColumn("block", block)


def _build_block_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("point")
    order, levels = build_cover_tree(normalize_vectors(_to_matrix(rows["embedding"])))
    return (
        rows.take(order)
        .append_column("place", [np.arange(len(order))])
        .append_column("level", [levels])
    )


def _candidate_cell_pairs(
    pivots: np.ndarray, radius_by_cell: dict[int, float], max_angle: float
) -> pa.Table:
    """Pair each ``cell`` with itself and each ``other_cell`` whose bounding ball is within ``max_angle`` of its own."""
    cells, levels = build_cover_tree(pivots)
    radii = np.array([radius_by_cell.get(cell, 0.0) for cell in cells]) + EPSILON
    pivot_tree = CoverTrees(pivots[cells], levels, radii)
    pairs = [np.stack([cells, cells])]
    for left, right, _ in pivot_tree.close_ranges(max_angle):
        src, dst, cosines = pivot_tree.pairs_in(left, right, -np.inf)
        close_pairs = cells[np.stack([src, dst])][
            :, angle(cosines) <= radii[src] + radii[dst] + max_angle
        ]
        pairs += [close_pairs, close_pairs[::-1]]
    return pa.table(list(np.hstack(pairs)), ["cell", "other_cell"])


def _traverse(
    trees: DataFrame,
    tiles: DataFrame,
    visit: Callable[[pa.Table, CoverTrees, float], pa.Table],
    columns: str,
    min_cosine: float,
) -> DataFrame:
    """Apply ``visit`` to the one or two cover trees in each tile, with ``columns`` as the output schema."""

    def visit_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("second", "ascending"), ("place", "ascending")])
        forest = CoverTrees(
            normalize_vectors(_to_matrix(rows["embedding"])), rows["level"].to_numpy()
        )
        return visit(rows, forest, min_cosine)

    num_tasks = max(
        trees.sparkSession.sparkContext.defaultParallelism,
        math.ceil(tiles.count() / 2 / _TILES_PER_TASK),
    )
    return (
        lookup_join(trees, tiles, ["block"])
        .withColumns(
            {
                "tile": F.expr("string(sort_array(array(block, other)))"),
                "second": F.expr("block > other"),
            }
        )
        .drop("block", "other")
        .repartition(num_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(visit_tile, columns)
    )


def _count_core_links(trees: DataFrame) -> DataFrame:
    """Count each core point's ``links`` within its core, with the core's smallest point ID as ``root``."""
    core_keys = ["cell", "dimensions"]
    members = trees.filter("block.core").select("block.*", "point", "copies")
    totals = materialize(
        members.groupBy(*core_keys).agg(
            F.expr("sum(copies) AS total"), F.expr("min(point) AS root")
        )
    )
    return lookup_join(members, totals, core_keys).selectExpr(
        "point", "total - copies AS links", "root"
    )


def _count_links(rows: pa.Table, trees: CoverTrees, min_cosine: float) -> pa.Table:
    """Count each linked point's ``links`` within a tile, with its component's smallest point ID as ``root``.

    Fully linked ranges are counted without enumerating their pairs.
    """
    ids = rows["point"].to_numpy()
    copies = rows["copies"].to_numpy()
    id_order = np.argsort(ids)
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.argsort(id_order)
    for left, right, all_close in trees.close_ranges(angle(min_cosine)):
        if all_close:
            link_counts[left] += copies[right].sum()
            link_counts[right] += (
                -copies[right] if left == right else copies[left].sum()
            )
            src = np.r_[left, right]
            dst = np.full(len(src), left.start)
        else:
            src, dst, _ = trees.pairs_in(left, right, min_cosine)
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
        if (needs_merge := roots[src] != roots[dst]).any():
            roots = min_component_labels(
                roots[src[needs_merge]], roots[dst[needs_merge]], len(roots)
            )[roots]
    return pa.table(
        {"point": ids, "links": link_counts, "root": ids[id_order[roots]]}
    ).filter(link_counts > 0)


def _list_links(rows: pa.Table, trees: CoverTrees, min_cosine: float) -> pa.Table:
    ranges = [
        (left, right) for left, right, _ in trees.close_ranges(angle(min_cosine))
    ] or [(slice(0, 1),) * 2]
    src, dst, cosines = map(
        np.concatenate,
        zip(*(trees.pairs_in(*pair, min_cosine) for pair in ranges), strict=True),
    )
    ids = rows["point"].to_numpy()
    return pa.table(
        {
            "a": np.minimum(ids[src], ids[dst]),
            "b": np.maximum(ids[src], ids[dst]),
            "cosine": cosines,
        }
    )


def _to_matrix(
    embeddings: pa.Array | pa.ChunkedArray,
    width: int | None = None,
    normalize: bool = False,
) -> np.ndarray:
    """Stack embeddings as matrix rows, optionally normalize them, then truncate or zero-pad to ``width``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return (normalize_vectors(matrix) if normalize else matrix)[:, :width]
