"""Connected components by iterative graph contraction.

In each iteration, every task picks one representative per component of its local edges. A node seen by several
tasks links their representatives, and those links form the next iteration's graph. Representatives are chosen by
a new pseudo-random priority each time, so the iteration count is logarithmic even for a long chain
(Bögeholz et al., "In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.shipping import register_pickle_by_value
from apexwatch.operators.joins import lookup_join
from apexwatch.scratch import materialize, release

register_pickle_by_value(__name__)

EDGES_PER_TASK = 500_000
MIN_TASKS = 2


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``, identified by a member node.

    Nodes with only self-loops are excluded. Each iteration is split across several tasks of at most roughly
    ``edges_per_task`` edges, and contraction continues until no edges remain.
    """
    remaining_edges = initial_edges = materialize(
        edges.select("a", "b").filter("a != b")
    )
    mappings = []
    while num_edges := remaining_edges.count():
        num_partitions = max(MIN_TASKS, math.ceil(num_edges / edges_per_task))
        mappings.append(
            materialize(
                _choose_representatives(
                    remaining_edges, num_partitions, seed=len(mappings)
                )
            )
        )
        remaining_edges = mappings[-1].selectExpr(
            "leader AS a", "explode(other_leaders) AS b"
        )
    if not mappings:
        return initial_edges.toDF("node", "component")

    release(initial_edges)
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping,
            labels.selectExpr("node AS leader", "leader AS last"),
            ["leader"],
            "left",
        )
        old_labels = labels
        labels = materialize(
            joined.selectExpr("node", "coalesce(last, leader) AS leader")
        )
        release(mapping, old_labels)
    return labels.selectExpr("node", "leader AS component")


def _choose_representatives(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Return each ``node`` with its representative (``leader``) and the other candidates (``other_leaders``).

    Each task proposes at most one candidate per node. Range partitioning keeps the partitions balanced, even when
    one node has most of the edges.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.repartitionByRange(num_partitions, "a", "b", F.spark_partition_id())
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
        )
        .mapInArrow(_propose_representatives, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(
            F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"),
            F.expr("collect_set(leader) AS leaders"),
        )
        .selectExpr("node", "leader", "array_remove(leaders, leader) AS other_leaders")
    )


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the minimum rank in its local component."""
    if not (batch_list := list(batches)):
        return
    edges = pa.Table.from_batches(batch_list)
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[node_indices] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )

    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    src, dst = np.split(np.argsort(rank_order)[node_indices], 2)
    yield pa.record_batch(
        {
            "node": nodes,
            "leader": nodes.take(min_component_labels(src, dst, len(nodes))),
        }
    )


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
