import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from apexwatch.llm import queries
from apexwatch.llm.jaccard_join import deduplicate, cluster_near_duplicates
from apexwatch.llm.prefix_tree import build_tree, find_similar_sets
from tests.llm.corpus import (
    get_component_min_ids,
    prose,
    make_text_df,
    with_conflicting_columns,
    words,
)
from tests.support import tuples


def brute_force_jaccard_clusters(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if a
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), min_id)
        for doc_id, min_id in get_component_min_ids(shingles, edges).items()
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.frozensets(st.integers(0, 9)), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    ),
    st.sampled_from([30, 50, 75, 100]),
)
def test_prefix_tree_pairs_match_brute_force(sets, threshold_pct):
    sizes = np.array(
        [max(len(shared) + unique_count, 1) for shared, unique_count in sets]
    )
    paths = [np.array(sorted(shared), np.int64) for shared, _ in sets]
    actual = [
        (int(left), right)
        for right, matches in find_similar_sets(paths, sizes, threshold_pct)
        for left in matches
    ]
    assert sorted(actual) == [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if 100 * (overlap := len(sets[left][0] & sets[right][0]))
        >= threshold_pct * (sizes[left] + sizes[right] - overlap)
    ]


def test_sets_with_common_prefix_share_nodes():
    root = build_tree(
        [np.array(path) for path in ([1, 2, 3, 7], [1, 2, 4], [1, 2])],
        np.array([4, 3, 2]),
    )
    assert (list(root.run), root.ending, root.longest_rest, root.least_size) == (
        [1, 2],
        [2],
        2,
        2,
    )
    assert sorted(list(child.run) for child in root.children) == [[3, 7], [4]]


def test_threshold_ties_transitive_duplicates_and_edge_cases_match_brute_force():
    base_words = words(1, 200)
    long_words = words(2, 60_000)
    texts = [
        *(
            " ".join(base_words[start : start + 11]) for start in (0, 1)
        ),  # 6 of 8 shingles are shared
        *(
            " ".join(base_words[start : start + 10]) for start in (20, 21)
        ),  # 5 of 7 shingles are shared
        *(" ".join(base_words[start : start + 60]) for start in range(50, 110, 6)),
        *(
            " ".join(long_words),
            " ".join(long_words[:-900]),
            " ".join(long_words[:30_000] + base_words),
        ),
        *(
            None,
            None,
            "",
            "",
            " \t\n",
            "One two",
            "one\x0bTWO\r",
            "one two three",
            "É a",
            "é a",
            "a\xa0b",
            "a b",
        ),
    ]
    rows = [(7 - 3 * index, text) for index, text in enumerate(texts)]
    actual = tuples(
        cluster_near_duplicates(
            with_conflicting_columns(
                make_text_df(rows), "set", "size", "digest", "shingle"
            )
        )
    )
    assert actual == brute_force_jaccard_clusters(rows)
    components = {doc_id: min_id for doc_id, _, min_id in actual}
    assert components[7] == components[4] and components[1] != components[-2]


def test_large_group_split_across_blocks_matches_brute_force():
    rng = random.Random(3)
    vocabulary = [f"w{index}" for index in range(18)]
    rows = [
        (doc_id, " ".join(rng.sample(vocabulary, rng.randint(6, 10))))
        for doc_id in range(260)
    ]
    rows += [
        (1000 + index, " ".join([*vocabulary[:12], f"own{index}"]))
        for index in range(130)
    ]
    expected = brute_force_jaccard_clusters(rows, width=1)
    assert 100 < len({min_id for *_, min_id in expected}) < 250
    assert (
        tuples(
            cluster_near_duplicates(make_text_df(rows), width=1, block_shingles=2_500)
        )
        == expected
    )


def test_keeps_one_row_per_cluster_with_duplicate_ids_and_nulls():
    rows = [
        (3, prose(1)),
        (3, prose(1)),
        (4, prose(1) + " End."),
        (5, "short"),
        (5, prose(2)),
        (6, prose(2)),
    ]
    rows += [(None, prose(1)), (None, prose(1)), (8, None), (9, None)]
    docs = with_conflicting_columns(make_text_df(rows), "row", "count", "component_id")
    deduplicated_df = deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert tuples(deduplicated_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, None, 3, 5, 8, 9)
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = tuples(pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    assert tuples(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_jaccard_clusters(rows)
