"""Rule-based risk scores for domain documents."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.operators.common import evaluate_once

PHISHING_KEYWORDS = ("login", "secure", "verify", "account")


@dataclass(frozen=True)
class Rule:
    """A signal that fires when ``condition``, a Spark SQL expression over a document's fields, is true."""

    signal: str
    weight: float
    category: str
    condition: str


@dataclass(frozen=True)
class Band:
    """A risk band with ``below`` as its exclusive upper bound. By default it covers all remaining scores."""

    name: str
    below: float = float("inf")


@dataclass(frozen=True)
class Policy:
    """Scoring rules and risk bands. Bands must be in ascending order, and a zero score always maps to ``zero_band``."""

    rules: Sequence[Rule]
    bands: Sequence[Band]
    zero_band: str = "clean"

    def __post_init__(self):
        if not self.rules or len({rule.signal for rule in self.rules}) < len(
            self.rules
        ):
            raise ValueError("a policy needs rules, each with a signal name of its own")

    @classmethod
    def from_dict(cls, config: dict) -> Self:
        """Build a policy from parsed JSON whose keys match the fields of ``Policy``, ``Rule`` and ``Band``."""
        rules = [Rule(**rule) for rule in config["rules"]]
        bands = [Band(**band) for band in config["bands"]]
        return cls(**{**config, "rules": rules, "bands": bands})


DEFAULT_POLICY = Policy(
    rules=(
        Rule("brand", 40, "impersonation", "size(brand_matches) > 0"),
        Rule(
            "lure",
            25,
            "phishing",
            " OR ".join(f"contains(label, '{word}')" for word in PHISHING_KEYWORDS),
        ),
        Rule("new", 15, "age", "is_new"),
        Rule("digits", 10, "structure", "digit_count >= 3"),
        Rule("hyphens", 10, "structure", "hyphen_count >= 2"),
    ),
    bands=(Band("low", below=30), Band("medium", below=60), Band("high")),
)


def with_brand_matches(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Set each document's ``brand_matches`` to a sorted array of the brands it matches."""
    per_document = matches.groupBy("fqdn", "tld").agg(
        F.expr("sort_array(collect_list(brand)) AS matched")
    )
    joined = documents.join(per_document, ["fqdn", "tld"], "left")
    return joined.withColumn(
        "brand_matches", F.expr("coalesce(matched, array())")
    ).drop("matched")


def score(documents: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Score documents, setting ``signals`` (with their weights), ``categories``, ``risk_score`` and ``risk_band``."""
    rules = sorted(policy.rules, key=lambda rule: rule.signal)
    evaluated = evaluate_once(
        documents, "fired", F.concat(*map(_rule_array_if_fired, rules))
    )
    risk_score = sum(
        F.zeroifnull(F.get("fired", i)["weight"]) for i in range(len(rules))
    )
    risk_band = F.when(F.col("risk_score") == 0, policy.zero_band)
    for band in policy.bands:
        risk_band = risk_band.when(F.col("risk_score") < band.below, band.name)
    derived_cols = {
        "signals": F.map_from_arrays("fired.signal", "fired.weight"),
        "categories": F.sort_array(F.array_distinct("fired.category")),
        "risk_band": risk_band,
    }
    return (
        evaluate_once(evaluated, "risk_score", risk_score)
        .withColumns(derived_cols)
        .drop("fired")
    )


def backtest(
    scored: DataFrame, verdicts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute precision and recall against abuse verdicts for each signal and each band (including higher bands).

    A single abusive verdict overrides any benign ones. Precision counts only labelled documents. Every signal
    and band gets a row, even if it flags nothing.
    """
    grouped_verdicts = verdicts.filter("verdict IN ('abusive', 'benign')").groupBy(
        F.expr("lower(fqdn) AS reported")
    )
    labels = grouped_verdicts.agg(F.expr("bool_or(verdict = 'abusive') AS abusive"))
    band_names = [band.name for band in policy.bands]
    flags = {
        ("signal", rule.signal): F.map_contains_key("signals", rule.signal)
        for rule in policy.rules
    }
    flags |= {
        ("band", name): F.col("risk_band").isin(band_names[i:])
        for i, name in enumerate(band_names)
    }

    def build_confusion_counts(kind: str, name: str, flagged: Column) -> Column:
        abusive = F.col("abusive")
        return F.struct(
            *(
                F.lit(kind).alias("kind"),
                F.lit(name).alias("name"),
                F.count_if(flagged).alias("flagged"),
            ),
            F.count_if(flagged & abusive).alias("true_positives"),
            F.count_if(flagged & ~abusive).alias("false_positives"),
            F.count_if(~flagged & abusive).alias("missed"),
        )

    labelled = scored.join(labels, F.expr("lower(fqdn) = reported"), "left")
    counts = labelled.agg(
        F.array(
            *(build_confusion_counts(*key, flagged) for key, flagged in flags.items())
        ).alias("rows")
    )
    return counts.select(F.inline("rows")).selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, true_positives + missed) AS recall",
    )


def _rule_array_if_fired(rule: Rule) -> Column:
    """Return a single-element array with the rule as a struct if it fires, or an empty array otherwise."""
    fields = {
        "signal": rule.signal,
        "weight": float(rule.weight),
        "category": rule.category,
    }
    rule_struct = F.struct(
        *(F.lit(value).alias(name) for name, value in fields.items())
    )
    return F.array_repeat(rule_struct, F.when(F.expr(rule.condition), 1).otherwise(0))
