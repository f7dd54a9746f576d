from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from apexwatch.llm import embedding_dedup
from apexwatch.llm.cover_tree import (
    MAX_LEVEL,
    EPSILON,
    CoverTrees,
    angle,
    build_cover_tree,
    normalize_vectors,
)
from apexwatch.llm.embedding_dedup import find_similar_pairs, cluster_embeddings
from tests.llm.corpus import get_component_min_ids, with_conflicting_columns
from tests.support import make_df, tuples

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def make_clustered_vectors(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    """Generate unit vectors: a third in one tight cluster, a third in loose clusters, and a third scattered."""
    rng = np.random.default_rng(seed)
    centroids = normalize_vectors(rng.normal(size=(9, dimensions)))
    noise_levels = np.arange(count) % 3
    noise = (
        rng.normal(size=(count, dimensions))
        * np.array([0.01, 0.22, 9])[noise_levels, None]
        / dimensions**0.5
    )
    return normalize_vectors(
        centroids[np.where(noise_levels, rng.integers(1, 9, count), 0)] + noise
    )


def build_cover_trees(*blocks: np.ndarray) -> CoverTrees:
    trees = [build_cover_tree(block) for block in blocks]
    points = np.vstack(
        [block[order] for block, (order, _) in zip(blocks, trees, strict=True)]
    )
    return CoverTrees(points, np.concatenate([levels for _, levels in trees]))


def test_levels_are_nested_and_radii_halve():
    tree = build_cover_trees(make_clustered_vectors(900, 3))
    for level in range(1, min(len(tree.bounds), MAX_LEVEL + 1)):
        assert set(tree.bounds[level - 1]) <= set(tree.bounds[level])
        assert tree.radii[level].max() <= np.pi / 2**level + 2 * EPSILON
    assert len(tree.radii[-1]) == 900


@pytest.mark.parametrize("dimensions", [2, 3, 8, 64])
@pytest.mark.parametrize("sizes", [(1500,), (900, 700), (1,), (1, 400)])
def test_traversal_yields_each_similar_pair_once(dimensions, sizes):
    trees = build_cover_trees(
        *np.split(make_clustered_vectors(sum(sizes), dimensions), sizes[:-1])
    )
    expected = np.triu(trees.points @ trees.points.T >= 0.95, 1)
    if len(sizes) == 2:
        expected[:, : sizes[0]] = expected[sizes[0] :] = False
    pair_counts = np.zeros(expected.shape, int)
    for left, right, all_close in trees.close_ranges(angle(0.95)):
        assert (
            not all_close or (trees.points[left] @ trees.points[right].T >= 0.95).all()
        )
        pair_counts[trees.pairs_in(left, right, 0.95)[:2]] += 1
    assert np.array_equal(pair_counts, expected)


def test_radii_prune_most_pairs_in_low_dimensions():
    tree = build_cover_trees(
        normalize_vectors(np.random.default_rng(1).normal(size=(6000, 2)))
    )
    ranges = [
        (left, right)
        for left, right, all_close in tree.close_ranges(angle(0.95))
        if not all_close
    ]
    assert (
        sum(
            (left.stop - left.start) * (right.stop - right.start)
            for left, right in ranges
        )
        < 0.15 * 6000**2 / 2
    )


def test_similar_pairs_across_blocks_match_brute_force():
    points = make_clustered_vectors(420, 3)
    points = np.vstack([points, points[:30], points[:1].repeat(20, axis=0)])
    cosines = points @ points.T
    edges = [
        pair for pair in combinations(range(len(points)), 2) if cosines[pair] >= 0.99
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = get_component_min_ids(range(len(points)), edges)
    vectors_df = make_df(EMBEDDINGS_SCHEMA, list(enumerate(points.tolist())))
    assert tuples(cluster_embeddings(vectors_df, 0.99, block_vectors=40)) == [
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]
    assert tuples(find_similar_pairs(vectors_df, 0.99, block_vectors=90), "a", "b") == [
        edge for edge in edges if edge[1] < 420
    ]


def test_large_near_duplicate_cluster_is_counted_without_block_traversal(monkeypatch):
    def spy_traverse(trees, tiles, *args):
        core_tile_counts.append(tiles.filter("block.core").count())
        return original_traverse(trees, tiles, *args)

    core_tile_counts = []
    original_traverse = embedding_dedup._traverse
    monkeypatch.setattr(embedding_dedup, "_traverse", spy_traverse)
    points = make_clustered_vectors(1800, 64)
    vectors_df = make_df(
        EMBEDDINGS_SCHEMA,
        [
            (vec_id, points[vec_id].tolist())
            for vec_id in range(1800)
            if vec_id % 3 != 1
        ],
    )
    counts_df = (
        cluster_embeddings(vectors_df, block_vectors=100)
        .groupBy("n_links", "kept")
        .count()
    )
    assert (tuples(counts_df), core_tile_counts) == (
        [(0, True, 600), (599, False, 599), (599, True, 1)],
        [0],
    )


def test_invalid_vectors_are_singletons_and_threshold_is_inclusive():
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3.0, 4.0]),
        (3, [1e300, -0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [(5, [-1e-300, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    clusters_df = cluster_embeddings(
        with_conflicting_columns(
            make_df(EMBEDDINGS_SCHEMA, rows), "point", "copies", "block"
        ),
        min_cosine=0.6,
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(10, 19))]
    assert tuples(clusters_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]
