"""Build and analyze the graph of domains that share uncommon IP addresses, nameservers or mail hosts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apexwatch.operators.certificates import ENTRY_KEY
from apexwatch.operators.common import top_n_per_group, filter_non_empty
from apexwatch.operators.components import connected_components
from apexwatch.operators.joins import HotKeys, salted_join
from apexwatch.operators.records import LINK_TYPES, filter_domain_records
from apexwatch.scratch import materialize

MAX_DOMAINS_PER_HOST = 50

# Query planning slows down as the plan grows, so materialize at this interval to truncate the lineage.
_ITERATIONS_PER_PLAN = 4


@dataclass(frozen=True)
class SharingGraph:
    """A bipartite graph of domains and host groups.

    ``domains`` contains every linked ``apex``, and ``memberships`` maps each apex to its host groups. A host group
    (ID in ``circle``, host count in ``hosts``) combines all hosts that have exactly the same domains. Hubs are
    excluded, so no group has more domains than the hub threshold. All hosts exclusive to one domain collapse
    into a single group.
    """

    domains: DataFrame
    memberships: DataFrame

    @property
    def shared(self) -> DataFrame:
        """The memberships of host groups with more than one domain."""
        return self.memberships.filter("circle_size > 1")


def build_graph(
    records: DataFrame, hub_domains: int = MAX_DOMAINS_PER_HOST
) -> SharingGraph:
    """Build the graph linking lowercased domains to their hosts.

    Hosts with more than ``hub_domains`` domains are excluded, as mass hosting is not evidence of a relationship.
    """
    links = materialize(
        filter_domain_records(records, LINK_TYPES)
        .selectExpr("lower(apex) AS apex", "query_type", "lower(response) AS response")
        .distinct()
    )
    # Keeping hub_domains + 1 domains per host is enough to detect a hub.
    host_groups = (
        top_n_per_group(links, ["response", "query_type"], ["apex"], hub_domains + 1)
        .groupBy("response", "query_type")
        .agg(F.expr("sort_array(collect_list(apex)) AS members"))
        .filter(f"size(members) <= {hub_domains:d}")
        .groupBy("members")
        .agg(F.expr("count(*) AS hosts"))
        .withColumn("circle", F.monotonically_increasing_id())
    )
    memberships = host_groups.selectExpr(
        "circle", "hosts", "size(members) AS circle_size", "explode(members) AS apex"
    )
    return SharingGraph(links.select("apex").distinct(), materialize(memberships))


def find_connected_components(
    memberships: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``cluster_id`` and ``cluster_size`` for each ``apex`` in a shared group. Group sizes must be bounded."""
    star_edges = memberships.select(
        F.min("apex").over(Window.partitionBy(*group_cols)).alias("a"),
        F.expr("apex AS b"),
    )
    components = connected_components(star_edges).withColumnRenamed("node", "apex")
    summaries = components.groupBy("component").agg(
        F.expr("min(apex) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return salted_join(components, summaries, ["component"]).drop("component")


def find_host_clusters(graph: SharingGraph) -> DataFrame:
    """Cluster domains transitively by shared hosts, returning each domain's cluster ID (the minimum apex) and size."""
    clusters = find_connected_components(graph.shared, ["circle"])
    return graph.domains.join(clusters, "apex", "left").selectExpr(
        "apex",
        "coalesce(cluster_id, apex) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def find_certificate_clusters(
    observations: DataFrame, hub_domains: int = MAX_DOMAINS_PER_HOST
) -> DataFrame:
    """Cluster domains transitively by shared certificates, since each certificate is controlled by one party.

    Certificates with more than ``hub_domains`` domains are treated as provider certificates and ignored.
    Isolated domains are omitted.
    """
    cert_domains = (
        filter_non_empty(observations, "apex").select(*ENTRY_KEY, "apex").distinct()
    )
    with_counts = cert_domains.withColumn(
        "domains", F.count("*").over(Window.partitionBy(*ENTRY_KEY))
    )
    return find_connected_components(
        with_counts.filter(f"domains BETWEEN 2 AND {hub_domains:d}"), ENTRY_KEY
    )


def related_domains(graph: SharingGraph, size: int = 5) -> DataFrame:
    """Return each domain's top ``size`` related domains by Jaccard similarity of their host sets.

    The hub threshold bounds the number of candidate pairs.
    """
    host_counts = graph.memberships.groupBy("apex").agg(F.expr("sum(hosts) AS total"))
    host_groups = (
        salted_join(graph.shared, host_counts, ["apex"])
        .groupBy("circle", "hosts")
        .agg(F.expr("collect_list((apex, total)) AS members"))
    )
    neighbours = (
        host_groups.selectExpr("*", "inline(members)")
        .selectExpr(
            "apex", "total", "hosts", "inline(members) AS (related_apex, related_total)"
        )
        .filter("apex != related_apex")
    )
    pairs = (
        neighbours.groupBy(
            "apex", "related_apex", F.expr("total + related_total AS both_totals")
        )
        .agg(F.expr("sum(hosts) AS shared_hosts"))
        .withColumn("similarity", F.expr("shared_hosts / (both_totals - shared_hosts)"))
    )
    top_pairs = top_n_per_group(
        pairs,
        ["apex"],
        [F.desc("similarity"), F.desc("shared_hosts"), "related_apex"],
        size,
    )
    return top_pairs.select(
        "apex", "position", "related_apex", "shared_hosts", "similarity"
    )


def propagate_risk(
    graph: SharingGraph,
    seeds: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Propagate risk scores in [0, 1] through the graph, with a prior of 1 for seeds and 0 for all other domains.

    In each iteration, a host gets the mean score of its domains. Each domain then gets the mean score of its
    hosts blended with its own prior, which has weight ``restart_prob``.
    """
    priors = materialize(
        graph.domains.join(
            seeds.withColumn("prior", F.lit(1.0)), "apex", "left"
        ).fillna({"prior": 0.0})
    )
    hot_domains = HotKeys(graph.memberships, ["apex"])
    scores = priors.withColumn("score", F.col("prior"))
    for iteration in range(1, iterations + 1):
        scores = (
            hot_domains.join(graph.memberships, scores)
            .selectExpr(
                "apex",
                "prior",
                "hosts",
                "avg(score) OVER (PARTITION BY circle) AS host_score",
            )
            .groupBy("apex", "prior")
            .agg(
                F.expr(
                    f"{restart_prob}D * prior + {1 - restart_prob}D * sum(hosts * host_score) / sum(hosts) AS score"
                )
            )
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    return priors.join(scores.drop("prior"), "apex", "left").selectExpr(
        "apex", "prior = 1 AS is_seed", "least(coalesce(score, prior), 1) AS score"
    )
