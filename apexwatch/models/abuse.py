"""A classifier trained on historical verdicts to estimate the probability that a domain is abusive."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.names import last_label, operator_domain
from apexwatch.functions.times import utc_day
from apexwatch.operators.brands import match_brands
from apexwatch.operators.documents import with_name_features
from apexwatch.operators.profiles import PROFILE_TYPES
from apexwatch.operators.records import filter_domain_records
from apexwatch.operators.scoring import PHISHING_KEYWORDS

# Manually scaled to roughly 0..1, so one regularization strength suits both these and the one-hot features.
NUMERIC_FEATURES = {
    "length": "least(label_len, 63) / 20",
    "hyphens": "least(hyphen_count, 4) / 2",
    "digits": "least(digit_count, 8) / 4",
    "digit_share": "2 * digit_ratio",
    "vowel_share": "2 * vowel_ratio",
    "consonant_run": "int(label RLIKE '[b-df-hj-np-tv-z]{5}')",
    "year_token": "int(has_year_token)",
    "lure_word": f"int(label RLIKE '{'|'.join(PHISHING_KEYWORDS)}')",
    "international": "int(startswith(label, 'xn--') OR octet_length(label) > label_len)",
    "brand_match": "int(brands > 0)",
    "measured": "int(lifetime > 0)",
    "age": "log1p(lifetime) / 3",
    "addresses": "log1p(address_count) / 2",
    "networks": "log1p(network_count)",
    "short_ttl": "int(least_ttl <= 300)",
    "takes_mail": "int(has_mail)",
    "signed": "int(has_dnssec)",
}
CATEGORICAL_FEATURES = ("tld", "nameserver_operator", "network")
NUM_HASHED_FEATURES = 2**15


@dataclass(frozen=True)
class EvaluationMetrics:
    """Test set metrics. ``area_under_roc`` is None unless both classes are present."""

    test_rows: int
    abusive_rows: int
    area_under_roc: float | None


def labelled_names(verdicts: DataFrame, test_start_date: date) -> DataFrame:
    """Label each name that has an abusive or benign verdict.

    Names first reported on or after ``test_start_date`` are assigned to the test split.
    """
    conclusive_verdicts = verdicts.filter(
        "fqdn IS NOT NULL AND verdict IN ('abusive', 'benign')"
    )
    split = F.when(F.min(utc_day("reported_at")) < test_start_date, "train").otherwise(
        "test"
    )
    return conclusive_verdicts.groupBy(F.expr("lower(fqdn) AS fqdn")).agg(
        split.alias("split"), F.expr("bool_or(verdict = 'abusive') AS abusive")
    )


def with_abuse_features(
    names: DataFrame, records: DataFrame, brand_terms: DataFrame
) -> DataFrame:
    """Add feature columns to distinct, lowercase ``fqdn`` values. No feature is derived from verdicts."""
    name_features = with_name_features(names.withColumn("tld", last_label("fqdn")))
    brand_counts = (
        match_brands(name_features, brand_terms)
        .groupBy("fqdn")
        .agg(F.expr("count(*) AS brands"))
    )
    # Spark pushes this semi-join below the aggregation only when the names can be broadcast.
    dns = _aggregate_dns_features(filter_domain_records(records, PROFILE_TYPES)).join(
        names, "fqdn", "left_semi"
    )
    return (
        name_features.join(brand_counts, "fqdn", "left")
        .join(dns, "fqdn", "left")
        .selectExpr(
            *names.columns,
            *(
                f"coalesce(double({expr}), 0) AS {name}"
                for name, expr in NUMERIC_FEATURES.items()
            ),
            *(f"string({name}) AS {name}" for name in CATEGORICAL_FEATURES),
        )
    )


def _aggregate_dns_features(records: DataFrame) -> DataFrame:
    answers = records.groupBy(
        F.expr("lower(apex) AS fqdn"), "query_type", "response"
    ).agg(
        F.expr("min(observed_date) AS first_seen"),
        F.expr("max(observed_date) AS last_seen"),
        F.expr("min(ttl) FILTER (WHERE ttl > 0) AS ttl"),
        F.expr("max(asn) FILTER (WHERE asn > 0) AS asn"),
    )
    ns_operator = F.when(
        F.expr("query_type = 'NS'"), operator_domain(F.lower("response"))
    )
    return answers.groupBy("fqdn").agg(
        F.expr("datediff(max(last_seen), min(first_seen)) + 1 AS lifetime"),
        F.expr("count_if(query_type = 'A') AS address_count"),
        F.expr("approx_count_distinct(asn, 0.15) AS network_count"),
        F.expr("min(if(query_type = 'A', ttl, NULL)) AS least_ttl"),
        F.expr("bool_or(query_type = 'MX') AS has_mail"),
        F.expr("bool_or(query_type IN ('DS', 'DNSKEY')) AS has_dnssec"),
        F.expr("min(asn) AS network"),
        F.min(ns_operator).alias("nameserver_operator"),
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Hashing needs no fitted vocabulary, so only the regression has to be saved."""
    feature_cols = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    return FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(df)


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the feature columns, using ``abusive`` as the label.

    Empty input falls back to one all-zero example per class, so the model scores every name 0.5.
    """
    if not (num_examples := examples.count()):
        placeholder_cols = {
            **dict.fromkeys(NUMERIC_FEATURES, F.lit(0.0)),
            "abusive": F.col("id") == 1,
        }
        placeholders = examples.sparkSession.range(num_examples := 2).withColumns(
            placeholder_cols
        )
        examples = examples.unionByName(placeholders, allowMissingColumns=True)
    regression = LogisticRegression(
        regParam=2 / num_examples, standardization=False, maxIter=30, tol=1e-3
    )
    return regression.fit(
        _with_feature_vector(examples).selectExpr(
            "features", "double(abusive) AS label"
        )
    )


def predict(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of abuse."""
    score = 1 - vector_to_array(F.col("probability"))[0]
    return model.transform(_with_feature_vector(features)).select(
        *features.columns, score.alias("score")
    )


def evaluate(scored: DataFrame) -> EvaluationMetrics:
    """Compute row counts and the ROC AUC of ``score`` against the ``abusive`` label."""
    total, abusive = scored.selectExpr("count(*)", "count_if(abusive)").first()
    if abusive in (0, total):
        return EvaluationMetrics(total, abusive, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return EvaluationMetrics(
        total,
        abusive,
        evaluator.evaluate(scored.selectExpr("score", "double(abusive) AS label")),
    )
