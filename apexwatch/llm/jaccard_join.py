"""Cluster near-duplicate documents with an exact Jaccard similarity join over word shingles, using prefix trees.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unique shingles to reach the threshold. This removes most of a corpus.
3. Sort each remaining set by global shingle frequency, rarest first. Similar sets then share a prefix shingle and
   fall into the same candidate group (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
4. Split each group into blocks of bounded size, and self-join each block using a prefix tree.
5. Join the blocks of a group with each other, skipping sets already known to be in the same cluster. This keeps the
   cost linear for a group of near-duplicates without losing any edge that could change a cluster.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.llm.frames import assign_component_ids, exclude_documents
from apexwatch.llm.prefix_tree import find_similar_sets
from apexwatch.llm.text import list_array, shingle_sets, split_words, text_udf
from apexwatch.operators.components import min_component_labels
from apexwatch.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_join_hint,
    skew_join,
)
from apexwatch.scratch import materialize, release

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
BLOCK_SHINGLES = 100_000

# Fixed per-set overhead added to the shingle count when sizing blocks. Limits the number of very small sets per block.
_SET_WEIGHT = 100


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold_pct: int = MIN_JACCARD_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each document is represented as a set of ``width``-word shingles, with A-Z lowercased; a shorter text is a single
    shingle. Two documents match if their Jaccard similarity is at least ``threshold_pct`` percent. Shingles are
    compared by 64-bit hash.

    Null and blank texts have no shingles and never match. Long texts are not truncated. The threshold is inclusive.
    Rows that share an id are treated as one document, using their largest shingle set, and rows with a null id are
    dropped. Empty input produces empty output. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    summary_udf = text_udf(
        partial(_compute_sizes_and_digests, width), "size BIGINT, digest BINARY"
    )
    doc_summaries = materialize(
        texts.select("doc_id", summary_udf("text").alias("set"))
        .groupBy("doc_id")
        .agg(F.expr("max(set) AS set"), F.expr("count(*) AS rows"))
        .select("doc_id", "rows", "set.*")
    )
    sets = materialize(
        doc_summaries.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.expr("min(doc_id) AS set_id"),
            F.expr("sum(rows) AS holders"),
            F.expr("max(rows) > 1 AS repeated"),
        )
    )
    sorted_sets = _sort_shingles_by_frequency(
        texts,
        _filter_candidate_sets(texts, sets, width, threshold_pct),
        width,
        threshold_pct,
    )
    clusters = _cluster_similar_sets(
        sorted_sets, threshold_pct, block_shingles
    ).withColumnRenamed("node", "set_id")

    with_canonical_ids = lookup_join(
        doc_summaries,
        sets.filter("holders > 1").select("digest", "set_id"),
        ["digest"],
        "left",
    )
    with_set_ids = with_canonical_ids.withColumn(
        "set_id", F.coalesce("set_id", "doc_id")
    )
    return lookup_join(with_set_ids, clusters, ["set_id"], "left").selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component_id, set_id) AS component_id"
    )


def deduplicate(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold_pct: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from ``cluster_near_duplicates``, preserving all columns.

    All rows with a null id are kept. If several rows share the minimum id, the one with the highest row hash is kept.
    """
    retained_docs = exclude_documents(
        docs,
        cluster_near_duplicates(docs, width, threshold_pct).filter(
            "doc_id != component_id"
        ),
    )
    duplicate_ids = broadcast_if_small(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    duplicate_rows = retained_docs.join(duplicate_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row")
    )
    deduped_rows = duplicate_rows.groupBy("row.doc_id").agg(
        F.max_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return exclude_documents(retained_docs, duplicate_ids.dropna()).union(
        deduped_rows.select("row.*")
    )


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Materialize and return the sets that could match another set.

    A set cannot match if its fraction of unique shingles exceeds what the threshold allows. Sampling 1.5 times
    that allowed fraction of the hash range prunes nearly every unique text, and never prunes a possible match.
    """
    sample_fraction = min(1.5 * (100 - threshold_pct) / 100, 1.0)
    sample_udf = text_udf(
        partial(_sample_shingles, width, sample_fraction), "array<bigint>"
    )
    unique_counts = (
        texts.select("doc_id", F.explode(sample_udf("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.expr("min(doc_id) AS set_id"), F.expr("count(*) AS holders"))
        .groupBy("set_id", "holders")
        .agg(F.expr("count(*) AS private"))
    )
    with_counts = sets.join(unique_counts, ["set_id", "holders"], "left")
    candidates = with_counts.filter(
        f"repeated OR 100 * (size - coalesce(private, 0)) >= {threshold_pct:d} * size"
    )
    return materialize(candidates.selectExpr("set_id AS doc_id", "digest"))


def _sort_shingles_by_frequency(
    texts: DataFrame, candidates: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return each remaining candidate with its ``size`` and shared ``shingles``, sorted by ascending ``frequencies``."""
    shingle_udf = text_udf(
        partial(_compute_digests_and_shingles, width),
        "digest BINARY, shingles ARRAY<BIGINT>",
    )
    shingled = texts.join(with_join_hint(candidates), "doc_id").select(
        "doc_id", "digest", shingle_udf("text").alias("set")
    )
    candidate_sets = materialize(
        shingled.selectExpr(
            "doc_id AS set_id", "if(set.digest = digest, set.shingles, NULL) AS set"
        )
    )
    postings = candidate_sets.selectExpr(
        "set_id", "bigint(size(set)) AS size", "explode(set) AS shingle"
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.expr("count(*) AS frequency"))
        .filter("frequency > 1")
    )
    sorted_sets = materialize(
        _join_on_shingle(postings, shared_shingles)
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(F.expr("sort_array(collect_set(struct(frequency, shingle))) AS path"))
        .filter(f"100L * size(path) >= {threshold_pct:d} * size")
        .selectExpr(
            "set_id",
            "size",
            "path.frequency AS frequencies",
            "path.shingle AS shingles",
        )
    )
    release(candidates, candidate_sets)
    return sorted_sets


def _build_candidate_groups(sorted_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Group sets by ``leader`` so that any two similar sets share a group in which the smaller is an ``anchor``.

    Uses prefix filtering: a set's prefix length is the number of unmatched shingles the threshold allows, plus one.
    The smaller set of a pair needs a shorter prefix, and is an anchor for those shingles. Each shingle's group is
    keyed by its minimum anchor id, so sets that share many shingles are not compared once per shingle.
    """
    min_overlap = f"({threshold_pct:d} * size + 99) div 100"
    min_anchor_overlap = f"({2 * threshold_pct:d} * size + {99 + threshold_pct:d}) div {100 + threshold_pct:d}"
    prefixes = sorted_sets.selectExpr(
        "set_id",
        f"size(shingles) + {_SET_WEIGHT} AS weight",
        f"size(shingles) - {min_anchor_overlap} AS last_anchored",
        f"posexplode(slice(shingles, 1, int(size(shingles) - {min_overlap} + 1))) AS (place, shingle)",
    ).selectExpr("shingle", "set_id", "weight", "place <= last_anchored AS anchor")
    leaders = (
        prefixes.groupBy("shingle")
        .agg(
            F.expr("min(if(anchor, set_id, NULL)) AS leader"),
            F.expr("count(*) AS sets"),
        )
        .filter("sets > 1 AND leader IS NOT NULL")
    )
    with_leaders = _join_on_shingle(prefixes, leaders.drop("sets"))
    return with_leaders.groupBy("leader", "set_id", "weight").agg(
        F.expr("bool_or(anchor) AS anchor")
    )


def _join_on_shingle(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join on ``shingle`` like ``skew_join``, using its low bit as the second join key since it is already a hash."""
    sides = [
        df.withColumn("odd", F.expr("shingle & 1 = 1")) for df in (postings, lookup)
    ]
    return sides[0].join(sides[1].hint("merge"), ["shingle", "odd"]).drop("odd")


def _cluster_similar_sets(
    sorted_sets: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Return the id (``node``) and ``component_id`` of each set that has at least one match."""
    members = materialize(_build_candidate_groups(sorted_sets, threshold_pct))
    split_groups = materialize(
        _count_blocks(members, ["leader"], block_shingles).filter("blocks > 1")
    )
    with_block_counts = lookup_join(members, split_groups, ["leader"], "left").fillna(
        1, ["blocks"]
    )
    # Replicate the leader to every block of its group, so that near-duplicates are connected across blocks.
    tile_ids = F.when(
        F.expr("set_id = leader"), F.expr("sequence(0, blocks - 1)")
    ).otherwise(F.array(_block_id()))
    edges = materialize(
        _join_tiles(
            with_block_counts.select(
                "leader", "set_id", F.explode(tile_ids).alias("tile")
            ),
            sorted_sets,
            threshold_pct,
        )
    )
    clusters = assign_component_ids(edges)
    if split_groups.isEmpty():
        return clusters

    split_members = lookup_join(
        with_block_counts.filter("blocks > 1"),
        clusters.toDF("set_id", "class"),
        ["set_id"],
        "left",
    )
    split_members = materialize(
        split_members.withColumn("class", F.coalesce("class", "set_id")).drop("blocks")
    )
    cross_edges = materialize(
        _join_tiles(
            _build_cross_block_tiles(split_members, block_shingles),
            sorted_sets,
            threshold_pct,
        )
    )
    return (
        clusters
        if cross_edges.isEmpty()
        else assign_component_ids(clusters.toDF("b", "a").unionByName(cross_edges))
    )


def _build_cross_block_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build block pairs that cover any two members, unless both are in the largest cluster or neither is an anchor."""
    largest_clusters = (
        members.groupBy("leader", "class")
        .count()
        .groupBy("leader")
        .agg(F.expr("max(struct(count, class)) AS top"))
    )
    with_core_flag = lookup_join(
        members, materialize(largest_clusters), ["leader"]
    ).withColumn("core", F.expr("class = top.class"))
    group_keys = ["leader", "core", "anchor"]
    block_counts = materialize(
        _count_blocks(with_core_flag, group_keys, block_shingles)
    )
    other_blocks = block_counts.selectExpr(
        "leader", "struct(core, anchor, blocks) AS other"
    )
    return (
        lookup_join(
            lookup_join(with_core_flag, block_counts, group_keys),
            other_blocks,
            ["leader"],
        )
        .filter("NOT (core AND other.core) AND (anchor OR other.anchor)")
        .withColumn("own", F.struct("core", "anchor", _block_id().alias("block")))
        .withColumn("block", F.expr("explode(sequence(0, other.blocks - 1))"))
        .withColumn("other", F.struct("other.core", "other.anchor", "block"))
        .selectExpr("leader", "set_id", "string(sort_array(array(own, other))) AS tile")
    )


def _count_blocks(
    members: DataFrame, group_keys: list[str], block_shingles: int
) -> DataFrame:
    num_blocks = F.least(
        F.ceil(F.sum("weight") / block_shingles), F.ceil(F.count("*") / 2)
    )
    return members.groupBy(*group_keys).agg(num_blocks.alias("blocks"))


def _block_id() -> Column:
    return F.expr("pmod(xxhash64(set_id), blocks)")


def _join_tiles(
    tiles: DataFrame, sorted_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all similar sets within each ``leader`` and ``tile``."""

    def self_join_tile(sets: pa.Table) -> pa.Table:
        return _spanning_links(sets.sort_by("set_id"), threshold_pct)

    with_shingles = skew_join(tiles, sorted_sets.hint("merge"), ["set_id"])
    return with_shingles.groupBy("leader", "tile").applyInArrow(
        self_join_tile, "a LONG, b LONG"
    )


def _spanning_links(sets: pa.Table, threshold_pct: int) -> pa.Table:
    frequencies, shingles = (
        pc.list_flatten(sets[name]).to_numpy() for name in ("frequencies", "shingles")
    )
    _, first_indices, inverse, counts = np.unique(
        shingles, return_index=True, return_inverse=True, return_counts=True
    )
    # Assign token ids in global frequency order. Tokens found in only one set of this tile sort last and are dropped.
    token_ids = np.argsort(np.lexsort((frequencies[first_indices], counts == 1)))[
        inverse
    ]
    num_shared = np.count_nonzero(counts > 1)
    end_offsets = np.cumsum(pc.list_value_length(sets["shingles"]).to_numpy())
    paths = [path[path < num_shared] for path in np.split(token_ids, end_offsets[:-1])]

    roots = np.arange(len(paths))
    for set_idx, matches in find_similar_sets(
        paths, sets["size"].to_numpy(), threshold_pct
    ):
        if len(unmerged := matches[roots[matches] != roots[set_idx]]):
            roots = min_component_labels(
                roots[unmerged], np.full(len(unmerged), roots[set_idx]), len(roots)
            )[roots]
    ids = sets["set_id"].to_numpy().astype(np.int64)
    non_root_mask = ids[roots] != ids
    return pa.table({"a": ids[roots][non_root_mask], "b": ids[non_root_mask]})


def _build_shingle_sets(width: int, texts: pa.Array) -> list[np.ndarray]:
    return shingle_sets(split_words(pc.ascii_lower(texts)), width)


def _hash_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate([np.empty(0, np.int64), *sets]),
        [len(shingles) for shingles in sets],
    )


def _compute_sizes_and_digests(width: int, texts: pa.Array) -> pa.Array:
    sets = _build_shingle_sets(width, texts)
    return pa.StructArray.from_arrays(
        [pa.array(map(len, sets), pa.int64()), _hash_sets(sets)], ["size", "digest"]
    )


def _compute_digests_and_shingles(width: int, texts: pa.Array) -> pa.Array:
    sets = _build_shingle_sets(width, texts)
    return pa.StructArray.from_arrays(
        [_hash_sets(sets), _to_list_array(sets)], ["digest", "shingles"]
    )


def _sample_shingles(width: int, share: float, texts: pa.Array) -> pa.Array:
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63
    return _to_list_array(
        [
            shingles[shingles <= max_hash]
            for shingles in _build_shingle_sets(width, texts)
        ]
    )
