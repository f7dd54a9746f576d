import random

import numpy as np
import pytest

from apexwatch.llm.queries import URL_RULES
from apexwatch.llm.tables import TABLE_SCHEMAS
from apexwatch.llm.url_filter import RULE_SCHEMA, classify_urls, propagate_trust
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, tuples


def test_applies_longest_matching_rule_across_host_and_parent_domains():
    cases = [
        (
            "https://A.Example.ORG/es/x?q=/",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12#/es/",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://other.org?u=http://x.com/de/", "other.org", "", None, "allow"),
        ("https://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("https://b.com:80/de/", "b.com:80", "/de/", None, "allow"),
        ("x://com/fr/\n", "com", "/fr/\n", "com/fr/", "allow"),
        ("http://tie.net/", "tie.net", "/", "tie.net/", "block"),
        *((url, "", "", None, "allow") for url in ("example.org/es/", "", None)),
    ]
    ids = [None, 0, *range(len(cases))]
    cases = [cases[0], cases[0], *cases]
    pages_df = make_df(
        TABLE_SCHEMAS["pages"],
        [(page_id, url, None) for page_id, (url, *_) in zip(ids, cases, strict=True)],
    )
    rules = [
        *URL_RULES,
        ("allow", "tie.net", "/"),
        ("block", "tie.net", "/"),
        (None, None, None),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "rule", "verdict"),
        make_df(RULE_SCHEMA, rules),
    )
    expected = [(page_id, *case[1:]) for page_id, case in zip(ids, cases, strict=True)]
    assert tuples(classified_df.drop("trust", "distrust")) == expected


def test_distrust_propagates_to_link_sources_but_not_targets():
    def make_page(host: str, html: str) -> dict:
        return {"url": f"http://{host}/", "html": html}

    pages = [
        make_page(
            "farm.net",
            "filler " * 100_000 + '<A class="x" HREF="https://Uncrawled.bad/offer">',
        ),
        make_page("feeder.net", "<a href=//farm.net>"),
        make_page("other.bad", '<a href="http://victim.net/">'),
        make_page("victim.net", '<a href="/home">'),
        make_page("forum.net", '<a rel="ugc nofollow" href="http://other.bad/">'),
        make_page("news.good", '<a href="http://reporter.net/story">'),
        make_page("reporter.net", '<a href="http://exposed.bad/">'),
    ]
    rules_df = make_df(RULE_SCHEMA, [("block", "bad", "/"), ("allow", "good", "/")])
    blocked_df = classify_urls(make_df(TABLE_SCHEMAS["pages"], pages), rules_df).filter(
        "verdict = 'block'"
    )
    assert tuples(blocked_df, "host", "rule") == [
        ("farm.net", None),
        ("feeder.net", None),
        ("other.bad", "bad/"),
    ]


@pytest.mark.parametrize("unlinked", [0, 50, 5000])
def test_unlinked_seed_hosts_do_not_affect_verdicts(unlinked):
    pages = [
        {"url": "http://a.com/de/"},
        {"url": "http://farm.net/", "html": '<a href="http://a.com/">'},
        {"url": "http://feeder.net/", "html": '<a href="http://farm.net/">'},
        *({"url": f"http://unlinked{n}.com/de/"} for n in range(unlinked)),
    ]
    classified_df = classify_urls(
        make_df(TABLE_SCHEMAS["pages"], pages), make_df(RULE_SCHEMA, URL_RULES)
    ).filter("host LIKE '%.net'")
    assert tuples(classified_df, "host", "verdict", "distrust") == [
        ("farm.net", "block", pytest.approx(0.5 * 0.85)),
        ("feeder.net", "block", pytest.approx(0.5 * 0.85**2)),
    ]


def test_contributions_below_tolerance_are_accumulated():
    links_df = make_df("host INT, target INT", [(0, host) for host in range(1, 201)])
    low_score_seeds = [(host, 0.0, 0.0015) for host in range(1, 201)]
    unlinked_seeds = [(host, 0.0, 1.0) for host in range(201, 301)]
    scores_df = propagate_trust(
        links_df,
        make_df(
            "host INT, trust DOUBLE, distrust DOUBLE", low_score_seeds + unlinked_seeds
        ),
        tolerance=0.01,
    )
    assert tuples(scores_df.filter("host = 0"), "distrust") == [
        (pytest.approx(0.85 * 200 * 0.0015),)
    ]


def test_scores_solve_the_personalised_pagerank_equations():
    rng, n_hosts, damping = random.Random(0), 12, 0.4
    links = [
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(45)
    ]
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links, strict=True))] = 1
    np.fill_diagonal(adjacency, 0)
    seeds = np.zeros((n_hosts, 2))
    seeds[[1, 2], 0], seeds[[0, 2], 1] = (1.0, 0.5), (1.0, 0.25)

    actual = np.zeros((n_hosts, 2))
    seeds_df = make_df(
        "host INT, trust DOUBLE, distrust DOUBLE",
        [(host, *pair) for host, pair in enumerate(seeds)],
    )
    for host, *scores in tuples(
        propagate_trust(
            make_df("host INT, target INT", links), seeds_df, damping, tolerance=0.005
        )
    ):
        actual[host] = scores
    for score_index, edges in enumerate((adjacency, adjacency.T)):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition_matrix.T, seeds[:, score_index]
        )
        assert actual[:, score_index] == pytest.approx(expected, abs=0.005)
