"""Tests comparing the substring and trigram joins with brute-force pairwise matching."""

import random
import string
import unicodedata
from itertools import combinations

import pytest

from apexwatch import schemas
from apexwatch.operators import brands, similarity
from apexwatch.queries.snapshots_sql import CURRENT_CORPUS
from tests import odd_feeds
from tests.support import make_string_df, make_corpus_df, make_df, tuples


def generate_single_edit_variants(text: str, alphabet: str) -> set[str]:
    splits = [(text[:index], text[index:]) for index in range(len(text) + 1)]
    return {
        head + letter + tail[skip:]
        for head, tail in splits
        for letter in ("", *alphabet)
        for skip in (0, 1)
    }


def test_finds_all_exact_substring_and_typo_brand_matches():
    alphabet, rng = "abü", random.Random(3)
    terms = [
        ("One", "abüaba"),
        ("One", "abüab"),
        ("One", "bbbaaaü"),
        ("Two", "abüaba"),
        ("Short", "üü"),
    ]
    typos = {term: generate_single_edit_variants(term, alphabet) for _, term in terms}
    labels = {"".join(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(1500)}
    labels.update(*typos.values())

    best_matches = {}
    for label in labels:
        for brand, term in terms:
            matches = [
                label == term,
                term in label,
                len(term) >= 6 and label in typos[term],
            ]
            if any(matches) and (label, brand) != ("abüaba", "Two"):
                best_matches[label, brand] = min(
                    (matches.index(True), term),
                    best_matches.get((label, brand), (3, "")),
                )

    brand_rows = [(brand, term.upper(), None, None) for brand, term in terms] + [
        ("Two", "", None, "ABÜABA.xa")
    ]
    corpus_df = make_corpus_df(*({"fqdn": f"{label}.xa"} for label in labels))
    assert tuples(
        brands.match_brands(corpus_df, make_df(schemas.BRAND_TERMS_SCHEMA, brand_rows))
    ) == sorted(
        ("xa", f"{label}.xa", brand, brands.MATCH_KINDS[kind], term)
        for (label, brand), (kind, term) in best_matches.items()
    )


def test_matches_brand_term_at_end_of_very_long_label():
    # Synthetic input simulating a domain list with its newlines stripped.
    label = "ü" + "7" * 300_000 + "zorvel"
    result_df = brands.match_brands(
        make_corpus_df({"fqdn": f"{label}.xa"}),
        make_df(schemas.BRAND_TERMS_SCHEMA, odd_feeds.BRAND_TERMS),
    )
    assert tuples(result_df, "brand", "match_kind") == [("Zorvel", "contains")]


def generate_label_families() -> set[str]:
    """Generate families of mutated labels, with lengths on both sides of the cutoffs where the join keys change."""
    rng = random.Random(4)
    alphabet = string.ascii_lowercase + "ü\U0001f600"
    labels = {"", "ab", "abc", "aaa", "aaaa", "abab", "baba", "abcabc", "bcabca"}
    labels.update(f"a-long-common-stem-{number}" for number in range(120))
    for length in (5, 6, 7, 9, 12, 16, 24, 40, 58, 64, 66, 68, 75, 82, 84, 110):
        family = ["".join(rng.choices(alphabet, k=length))]
        for _ in range(25):
            parent = rng.choice(family)
            insertion = "".join(rng.choices(alphabet, k=rng.randrange(4)))
            index = rng.choice([0, len(parent), rng.randrange(len(parent) + 1)])
            family.append(
                parent[:index] + insertion + parent[index + rng.randrange(3) :]
            )
        labels.update(family)
    return labels


@pytest.mark.parametrize(
    ("threshold", "labels_per_task"), [(0.7, 1000), (0.8, 1000), (0.8, 5), (1.0, 1000)]
)
def test_similarity_join_matches_brute_force_jaccard(threshold, labels_per_task):
    labels = generate_label_families()
    trigrams = {
        label: {label[start : start + 3] for start in range(len(label) - 2)}
        for label in labels
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(
            sorted(label for label in labels if trigrams[label]), 2
        )
    )
    result_df = similarity.find_similar_labels(
        make_string_df("label", [*labels, *labels]), threshold, labels_per_task
    )
    assert tuples(result_df) == [pair for pair in scored_pairs if pair[2] >= threshold]
