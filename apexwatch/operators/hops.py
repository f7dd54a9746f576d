"""Compute the distance, in pivots, from each domain to the nearest known abusive domain.

A multi-source shortest-path search runs one Spark pass per iteration until no distance improves. The dense part
of the graph has a diameter of only a few hops, but anyone can create arbitrarily long chains. Shortcut edges are
therefore precomputed by pointer doubling, so a chain of any length is traversed in a single iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.operators.common import union_all
from apexwatch.operators.joins import HotKeys, skew_join
from apexwatch.operators.sharing_graph import SharingGraph
from apexwatch.scratch import materialize, release


def hops_from_seeds(graph: SharingGraph, seeds: DataFrame) -> DataFrame:
    """Return each reachable domain with its nearest seed and distance in ``hops``. Ties go to the lowest seed name."""
    groups = graph.shared.groupBy("circle").agg(F.expr("collect_list(apex) AS members"))
    members = groups.withColumn("apex", F.explode("members"))
    adjacency = materialize(
        members.selectExpr(
            "apex", "array_remove(members, apex) AS reached", "1 AS length"
        )
    )
    edges = adjacency.unionByName(_build_chain_shortcuts(adjacency, seeds))
    hot_domains = HotKeys(edges, ["apex"])

    sources = graph.domains.join(seeds, "apex", "left_semi")
    paths = materialize(
        sources.selectExpr(
            "apex", "struct(0 AS hops, apex AS nearest_seed) AS way", "true AS improved"
        )
    )
    while not (frontier := paths.filter("improved")).isEmpty():
        candidate_paths = hot_domains.join(edges, frontier).selectExpr(
            "explode(reached) AS apex",
            "struct(way.hops + length AS hops, way.nearest_seed) AS way",
            "improved",
        )
        all_paths = paths.withColumn("improved", F.lit(False)).unionByName(
            candidate_paths
        )
        shortest_paths = all_paths.groupBy("apex").agg(
            F.expr("min(struct(way, improved)) AS best")
        )
        previous_paths = paths
        paths = materialize(shortest_paths.select("apex", "best.*"))
        release(previous_paths)
    return paths.select("apex", "way.*")


def _build_chain_shortcuts(adjacency: DataFrame, seeds: DataFrame) -> DataFrame:
    """Build shortcut edges from each chain endpoint to the domains on the chain, with their ``length`` in hops.

    A chain consists of non-seed domains of degree two: each is in exactly two groups, with one other domain per
    group. Each iteration doubles a path by appending the path that starts with its last edge, until it reaches an
    endpoint. Isolated cycles have no endpoint and are dropped, since no seed can reach them.
    """
    chain_nodes = (
        adjacency.groupBy("apex")
        .agg(
            *map(
                F.expr,
                (
                    "sum(size(reached)) AS degree",
                    "min(reached[0]) AS one",
                    "max(reached[0]) AS other",
                ),
            )
        )
        .filter("degree = 2 AND one != other")
        .join(seeds, "apex", "left_anti")
        .withColumnRenamed("apex", "first")
    )
    edges = adjacency.filter("size(reached) = 1").selectExpr(
        "apex AS origin", "reached[0] AS first"
    )
    two_hop_paths = skew_join(edges, chain_nodes, ["first"]).withColumn(
        "last", F.expr("if(origin = one, other, one)")
    )
    paths = materialize(
        two_hop_paths.selectExpr(
            "origin",
            "first",
            "first AS previous",
            "last",
            "2 AS length",
            "false AS ended",
        )
    )
    previous_count = None
    while (active_count := paths.filter("NOT ended").count()) not in (
        0,
        previous_count,
    ):
        next_paths = paths.selectExpr(
            "origin AS previous", "first AS last", "struct(*) AS next"
        )
        extended = (
            paths.filter("NOT ended")
            .join(next_paths, ["previous", "last"], "left")
            .selectExpr(
                *("origin", "first"),
                "coalesce(next.previous, previous) AS previous",
                "coalesce(next.last, last) AS last",
                "length + coalesce(next.length - 1, 0) AS length",
                "coalesce(next.ended, true) AS ended",
            )
        )
        previous_paths = paths
        paths = materialize(union_all([paths.filter("ended"), extended]))
        previous_count = active_count
        release(previous_paths)
    return paths.filter("ended").selectExpr(
        "last AS apex", "array(origin) AS reached", "length"
    )
