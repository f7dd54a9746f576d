"""Extract the registered domain (apex) of a name using public suffix rules."""

from collections import defaultdict
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.parsing import to_sql_literals
from apexwatch.operators.joins import skew_join

MAX_INLINE_RULES = 20_000


class _RuleGroup(NamedTuple):
    """A group of rules that can be matched with one lookup. Groups that sort higher take precedence."""

    exception: bool
    labels: int
    wildcard: bool

    @property
    def fixed_labels(self) -> int:
        return self.labels - self.wildcard

    @property
    def suffix_labels(self) -> int:
        return self.labels - self.exception


class SuffixList:
    """Plain (``co.uk``), wildcard (``*.ck``) and exception (``!www.ck``) rules, read from a ``suffix_rule`` column.

    Up to ``max_inline_rules`` rules are inlined as hash-set lookups in a single projection, so apex extraction
    needs no shuffle and works on streaming DataFrames. Larger rule sets fall back to joins.
    """

    def __init__(self, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES):
        self._inline_rules = max_inline_rules
        # Plain single-label rules are redundant with the default rule.
        self._rules = rules.selectExpr(
            "startswith(suffix_rule, '!') AS exception",
            "size(split(suffix_rule, '[.]')) AS labels",
            "suffix_rule RLIKE '^!?[*][.]' AS wildcard",
            "regexp_replace(suffix_rule, '^!?([*][.])?', '') AS fixed",
        ).filter("exception OR labels > 1")

    def with_apex(
        self, df: DataFrame, name: Column | str, output_col: str = "apex"
    ) -> DataFrame:
        """Add the apex (longest matching suffix plus one label) of a name that has no trailing dots.

        Exception rules take precedence. If no rule matches, the suffix is the last label. The apex is empty
        for a bare suffix or a name with an empty label. Matching is case-sensitive.
        """
        names = df.withColumn(
            "whole_name", F.col(name) if isinstance(name, str) else name
        )
        names = names.selectExpr(
            "*", "substring_index(whole_name, '.', -2) AS last_two_labels"
        )
        if self._inlined_tests is None:
            names, predicates = self._joined_tests(names)
        else:
            predicates = self._inlined_tests
        passthrough_cols = [
            f"`{column}`" for column in df.columns if column != output_col
        ]
        return names.selectExpr(
            *passthrough_cols, f"{_apex_sql(predicates)} AS {output_col}"
        )

    @cached_property
    def _inlined_tests(self) -> dict[_RuleGroup, str] | None:
        rules = self._rules.take(self._inline_rules + 1)
        if len(rules) > self._inline_rules:
            return None
        by_group = defaultdict(set)
        for *group_fields, suffix in rules:
            by_group[_RuleGroup(*group_fields)].add(suffix)
        return {
            group: _is_listed_sql(group.fixed_labels, suffixes)
            for group, suffixes in by_group.items()
        }

    @cached_property
    def _shapes(self) -> list[_RuleGroup]:
        return [
            _RuleGroup(*row)
            for row in self._rules.select(*_RuleGroup._fields).distinct().collect()
        ]

    def _joined_tests(
        self, names: DataFrame
    ) -> tuple[DataFrame, dict[_RuleGroup, str]]:
        predicates = {group: f"listed_{i}" for i, group in enumerate(self._shapes)}
        for group, flag_col in predicates.items():
            group_filter = " AND ".join(
                f"{field} = {value}" for field, value in group._asdict().items()
            )
            lookup = (
                self._rules.filter(group_filter)
                .selectExpr("fixed", f"true AS {flag_col}")
                .distinct()
            )
            names = skew_join(
                names.withColumn("fixed", F.expr(_last_labels_sql(group.fixed_labels))),
                lookup,
                ["fixed"],
                "left",
            )
        return names, predicates


def _last_labels_sql(num_labels: int) -> str:
    """Build SQL for a name's trailing labels. The last two are the apex of most names, so they are precomputed."""
    if num_labels == 2:
        return "last_two_labels"
    return f"substring_index({'whole_name' if num_labels > 2 else 'last_two_labels'}, '.', -{num_labels})"


def _is_listed_sql(num_labels: int, suffixes: set[str]) -> str:
    predicate = (
        f"{_last_labels_sql(num_labels)} IN ({to_sql_literals(sorted(suffixes))})"
    )
    if num_labels <= 2:
        return predicate
    two_label_suffixes = {".".join(suffix.split(".")[-2:]) for suffix in suffixes}
    return f"{_is_listed_sql(2, two_label_suffixes)} AND {predicate}"


def _apex_for_suffix_sql(num_labels: int) -> str:
    return f"if({_last_labels_sql(num_labels)} = whole_name, '', {_last_labels_sql(num_labels + 1)})"


def _apex_sql(predicates: dict[_RuleGroup, str]) -> str:
    cases = ["WHEN startswith(whole_name, '.') OR contains(whole_name, '..') THEN ''"]
    for group, predicate in sorted(predicates.items(), reverse=True):
        has_wildcard_label = (
            f"{_last_labels_sql(group.fixed_labels)} != whole_name"
            if group.wildcard
            else "true"
        )
        cases.append(
            f"WHEN {predicate} AND {has_wildcard_label} THEN {_apex_for_suffix_sql(group.suffix_labels)}"
        )
    cases.append("WHEN contains(whole_name, '.') THEN last_two_labels")
    return f"coalesce(CASE {' '.join(cases)} END, '')"
