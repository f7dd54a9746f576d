"""Compare iterative graph jobs with Python reference implementations on graphs with long chains, hubs and cycles."""

import random
from collections import defaultdict
from itertools import pairwise
from statistics import mean

import pytest

from apexwatch import schemas
from apexwatch.operators import aliases, certificates, sharing_graph
from apexwatch.operators.components import connected_components
from apexwatch.operators.hops import hops_from_seeds
from tests.odd_feeds import certificate
from tests.support import at, make_string_df, make_df, history, may, record, tuples

HUB_DEGREE_THRESHOLD = 4
SEED_DOMAINS = ["d03.xa", "d17.xa", "d40.xa", "hubbed.xa", "unlinked.xa"]

_rng = random.Random(5)
EDGES = {
    (f"d{_rng.randrange(70):02d}.xa", f"h{_rng.randrange(70)}") for _ in range(130)
}
EDGES |= {
    (apex, "hub") for apex in ("d03.xa", "d04.xa", "d05.xa", "d06.xa", "hubbed.xa")
}
EDGES |= {(apex, f"twin{i}") for apex in ("d17.xa", "d18.xa") for i in range(3)}

DOMAINS = sorted({apex for apex, _ in EDGES})
DOMAINS_BY_HOST = {
    host: {apex for apex, edge_host in EDGES if edge_host == host} for _, host in EDGES
}
HUBS = {
    host
    for host, domains in DOMAINS_BY_HOST.items()
    if len(domains) > HUB_DEGREE_THRESHOLD
}
HOSTS_BY_DOMAIN = {
    apex: {host for domain, host in EDGES if domain == apex} - HUBS for apex in DOMAINS
}


def compute_shortest_distances(start: str) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for apex in queue:
        for neighbor in {
            domain for host in HOSTS_BY_DOMAIN[apex] for domain in DOMAINS_BY_HOST[host]
        } - distances.keys():
            distances[neighbor] = distances[apex] + 1
            queue.append(neighbor)
    return distances


@pytest.fixture(scope="module")
def graph():
    rows = [
        record(convert_case(apex), "NS", convert_case(host))
        for apex, host in EDGES
        for convert_case in (str.lower, str.upper)
    ]
    return sharing_graph.build_graph(history(rows), HUB_DEGREE_THRESHOLD)


def test_clusters(graph):
    reachable = {apex: compute_shortest_distances(apex) for apex in DOMAINS}
    assert tuples(sharing_graph.find_host_clusters(graph)) == [
        (apex, min(members), len(members)) for apex, members in reachable.items()
    ]


def test_hops_from_seeds(graph):
    seed_distances = defaultdict(list)
    for seed in set(SEED_DOMAINS) & set(DOMAINS):
        for apex, hops in compute_shortest_distances(seed).items():
            seed_distances[apex].append((hops, seed))
    result_df = hops_from_seeds(graph, make_string_df("apex", SEED_DOMAINS))
    assert tuples(result_df) == sorted(
        (apex, *min(candidates)) for apex, candidates in seed_distances.items()
    )


def test_hops_use_nearest_seed_on_long_chain():
    names = [f"d{i:04d}.xa" for i in range(3001)]
    records_df = history(
        record(names[i + offset], "NS", f"h{i}")
        for i in range(3000)
        for offset in (0, 1)
    )
    result_df = hops_from_seeds(
        sharing_graph.build_graph(records_df),
        make_string_df("apex", [names[0], names[-1]]),
    )
    assert tuples(result_df) == [
        (name, *min((i, names[0]), (3000 - i, names[-1])))
        for i, name in enumerate(names)
    ]


def test_hops_use_shortest_path_through_dense_subgraph_and_exclude_unreachable_cycle():
    chain = ["seed.xa", *(f"c{i}.xa" for i in range(9)), "far.xa", "beyond.xa"]
    cycle = [f"r{i % 5}.xa" for i in range(6)]
    domain_groups = [
        *pairwise(chain),
        *pairwise(cycle),
        ("seed.xa", "a.xa", "b.xa"),
        ("a.xa", "b.xa", "far.xa"),
    ]
    records_df = history(
        record(apex, "NS", f"h{i}")
        for i, group in enumerate(domain_groups)
        for apex in group
    )
    result_df = hops_from_seeds(
        sharing_graph.build_graph(records_df), make_string_df("apex", ["seed.xa"])
    )
    expected_chain_hops = dict(
        zip(chain, [0, 1, 2, 3, 4, 5, 6, 5, 4, 3, 2, 3], strict=True)
    )
    assert dict(tuples(result_df, "apex", "hops")) == {
        "a.xa": 1,
        "b.xa": 1,
        **expected_chain_hops,
    }


def test_related_domains(graph):
    expected = []
    for apex, apex_hosts in HOSTS_BY_DOMAIN.items():
        neighbors = {
            other: hosts
            for other, hosts in HOSTS_BY_DOMAIN.items()
            if other != apex and apex_hosts & hosts
        }
        candidates = [
            (
                other,
                len(apex_hosts & hosts),
                len(apex_hosts & hosts) / len(apex_hosts | hosts),
            )
            for other, hosts in neighbors.items()
        ]
        top_matches = sorted(candidates, key=lambda row: (-row[2], -row[1], row[0]))[:3]
        expected += [(apex, rank, *row) for rank, row in enumerate(top_matches, 1)]
    assert tuples(sharing_graph.related_domains(graph, size=3)) == expected


def test_propagate_risk(graph):
    scores = priors = {apex: float(apex in SEED_DOMAINS) for apex in DOMAINS}
    for _ in range(10):
        host_scores = {
            host: mean(scores[apex] for apex in domains)
            for host, domains in DOMAINS_BY_HOST.items()
        }
        scores = {
            apex: (
                0.15 * priors[apex] + 0.85 * mean(host_scores[host] for host in hosts)
                if hosts
                else priors[apex]
            )
            for apex, hosts in HOSTS_BY_DOMAIN.items()
        }
    result_df = sharing_graph.propagate_risk(
        graph, make_string_df("apex", SEED_DOMAINS)
    )
    assert dict(tuples(result_df, "apex", "score")) == pytest.approx(scores)


def test_connected_components_merges_chains_spanning_multiple_tasks():
    nodes = random.Random(6).sample(range(3000), 3000)
    chains = [nodes[:2000], nodes[2000:2998], nodes[2998:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    members = defaultdict(set)
    for node, component in tuples(
        connected_components(
            make_df("a INT, b INT", [*edges, (-1, -1)]), edges_per_task=100
        )
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len, reverse=True) == [
        set(chain) for chain in chains
    ]


def test_certificate_clusters_are_transitive_and_exclude_hub_certificates(suffixes):
    name_lists = [
        ("a.xa", "www.b.xa"),
        ("*.b.xa", "c.xa", "xa"),
        ("d.xa", "www.d.xa"),
        ("c.xa", "d.xa", "e.xa"),
    ]
    entries = [
        certificate(index, at(29), *names) for index, names in enumerate(name_lists)
    ]
    observations_df = certificates.extract_observations(
        make_df(schemas.CT_CERTIFICATES_SCHEMA, entries), suffixes
    )
    result_df = sharing_graph.find_certificate_clusters(observations_df, hub_domains=2)
    assert tuples(result_df) == [(apex, "a.xa", 3) for apex in ("a.xa", "b.xa", "c.xa")]


def test_resolves_long_alias_chains_and_detects_cycles():
    rng = random.Random(7)
    targets = {f"chain{i}": f"chain{i + 1}" for i in range(100)}
    targets |= {f"ring{i}": f"ring{(i + 1) % 37}" for i in range(37)}
    targets |= {f"way{i}": rng.choice([*targets, f"way{i}", "host"]) for i in range(60)}

    def resolve_alias(alias: str) -> tuple:
        for hops in range(1, len(targets) + 1):
            if (alias := targets[alias]) not in targets:
                return alias, hops, False
        return None, None, True

    alias_rows = [(alias, may(29), target) for alias, target in targets.items()] + [
        ("chain100", may(28), "chain0")
    ]
    result_df = aliases.resolve_alias_chains(
        make_df("alias_name STRING, data_date DATE, target STRING", alias_rows)
    )
    expected = [(may(29), alias, *resolve_alias(alias)) for alias in sorted(targets)]
    assert tuples(result_df) == [(may(28), "chain100", "chain0", 1, False), *expected]
