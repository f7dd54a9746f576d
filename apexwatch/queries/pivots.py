"""Pivots and graph searches over shared addresses, nameservers and mail hosts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apexwatch.operators import aliases, hops, pivots, sharing_graph
from apexwatch.operators.records import HOST_TYPES, LINK_TYPES
from apexwatch.plans import bulk_dns
from apexwatch.queries.feeds import REPORT_DAY, Feeds, flatten_arrays
from apexwatch.scratch import materialize

WATCHED_HOSTS = (
    ("A", "10.20.0.10"),
    ("NS", "ns1.parkvelo.example"),
    ("MX", "mx1.zinamail.example"),
)


def pivot_domains(
    spark: SparkSession, data_dir: str, hosts: Sequence[tuple[str, str]] = WATCHED_HOSTS
) -> DataFrame:
    """Write the history sorted by response, then look up all domains on the given hosts."""
    feeds = Feeds(spark, data_dir)
    history_df = feeds.platform.lake.history.by_response.replace(
        materialize(feeds.records())
    )
    return pivots.domains_on_hosts(history_df, hosts)


def pivot_from_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged domains on any host that an abusive domain has used.

    The host's domain count and the number of overlapping days help distinguish real leads from mass hosting.
    """
    feeds = Feeds(spark, data_dir)
    return pivots.neighbours_of_flagged(
        feeds.records(HOST_TYPES), feeds.table("domain_verdicts")
    )


def top_shared_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's five most shared addresses, nameservers and mail hosts.

    These are parking and hosting services, so sharing one does not imply that domains are related.
    """
    return pivots.top_shared_hosts(Feeds(spark, data_dir).records(LINK_TYPES))


def shared_host_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct domain and name counts per host over a rolling seven-day window."""
    return pivots.estimate_rolling_host_counts(
        Feeds(spark, data_dir).records(HOST_TYPES)
    )


def infrastructure_hosts_ingest(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Store and return the nameservers and mail hosts for ``day``, with their addresses and domain counts."""
    feeds = Feeds(spark, data_dir)
    hosts = bulk_dns.store_hosts(
        feeds.platform, day, feeds.records(["NS", "MX"]), feeds.answers
    )
    return flatten_arrays(hosts.drop("observed_date"))


def related_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related domains for each domain, ranked by the Jaccard similarity of their hosts.

    Hosts with more than 50 domains are excluded because they do not indicate common ownership.
    """
    return sharing_graph.related_domains(
        sharing_graph.build_graph(Feeds(spark, data_dir).records(LINK_TYPES))
    )


def infrastructure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains into connected components of the shared-host graph, excluding mass hosting.

    A cluster is the natural scope of one investigation or takedown.
    """
    return sharing_graph.find_host_clusters(
        sharing_graph.build_graph(Feeds(spark, data_dir).records(LINK_TYPES))
    )


def pivot_expansion_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain reachable from the abusive seed domains, with its hop count and nearest seed."""
    feeds = Feeds(spark, data_dir)
    seeds_df = pivots.flagged_domains(feeds.table("domain_verdicts"))
    return hops.hops_from_seeds(
        sharing_graph.build_graph(feeds.records(LINK_TYPES)), seeds_df
    )


def abuse_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every domain by propagating risk from abusive domains through shared hosts."""
    feeds = Feeds(spark, data_dir)
    seeds_df = pivots.flagged_domains(feeds.table("domain_verdicts"))
    return sharing_graph.propagate_risk(
        sharing_graph.build_graph(feeds.records(LINK_TYPES)), seeds_df
    )


def cname_chain_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each day's CNAME chains to their final targets, flagging chains that loop."""
    return aliases.resolve_alias_chains(
        aliases.get_alias_targets(Feeds(spark, data_dir).table("dns_measurements"))
    )
