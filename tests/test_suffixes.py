"""Tests for apex extraction against a brute-force reference implementation."""

from itertools import product

import pytest

from apexwatch.operators.suffixes import MAX_INLINE_RULES, SuffixList
from tests.support import make_string_df, get_physical_plan, tuples

SUFFIX_RULES = [
    "a",
    "b.a",
    "c.b.a",
    "*.b",
    "!a.b",
    "*.c.b",
    "!b.c.b",
    "*.a.c",
    "a.a.a.c",
    "B.c",
]
NAMES = [
    ".".join(labels)
    for size in range(1, 6)
    for labels in product(["a", "b", "c", "B", ""], repeat=size)
]


def brute_force_apex(name: str, rules: list[str]) -> str:
    labels = name.split(".")

    def get_match_length(rule: str) -> int:
        parts = rule.split(".")
        pairs = zip(reversed(parts), reversed(labels), strict=False)
        return (
            len(parts)
            if len(parts) <= len(labels)
            and all(part in ("*", label) for part, label in pairs)
            else 0
        )

    exception_length = max(
        (get_match_length(rule[1:]) for rule in rules if rule.startswith("!")),
        default=0,
    )
    suffix_length = (
        exception_length - 1
        if exception_length
        else max([1, *map(get_match_length, rules)])
    )
    return (
        ""
        if "" in labels or len(labels) <= suffix_length
        else ".".join(labels[-suffix_length - 1 :])
    )


@pytest.mark.parametrize(
    ("rules", "inline_rules"),
    [(SUFFIX_RULES, MAX_INLINE_RULES), (SUFFIX_RULES, 2), ([], MAX_INLINE_RULES)],
    ids=["inlined", "joined", "no rules"],
)
def test_apex_matches_brute_force_for_all_short_names(rules, inline_rules):
    names = {name.rstrip(".") for name in NAMES}
    suffixes = SuffixList(make_string_df("suffix_rule", rules), inline_rules)
    result_df = suffixes.with_apex(make_string_df("name", names), "name")
    assert tuples(result_df) == sorted(
        (name, brute_force_apex(name, rules)) for name in names
    )


def test_production_size_suffix_list_requires_no_join():
    rules = [f"s{i}.t{i % 300}" for i in range(10_000)]
    result_df = SuffixList(make_string_df("suffix_rule", rules)).with_apex(
        make_string_df("name", ["w.a.s7.t7", "w.a.s7.t8"]), "name"
    )
    assert tuples(result_df, "apex") == [("a.s7.t7",), ("s7.t8",)]
    assert "Join" not in get_physical_plan(result_df)
