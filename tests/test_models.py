"""Tests for model quality on held-out data and for label leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from apexwatch.models import abuse, name_language, name_shapes
from apexwatch.plans import training
from apexwatch.queries.feeds import Feeds
from tests.support import at, make_string_df, make_corpus_df, may, tuples


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([score for abusive, score in labeled_scores if abusive == label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.fixture(scope="module")
def trained(spark, sample_dir) -> training.TrainingResult:
    feeds = Feeds(spark, sample_dir)
    return training.train_classifier(feeds.platform, feeds.records(), may(29))


def test_classifier_meets_minimum_auc_and_reports_test_metrics(trained):
    test_scores = tuples(trained.scores.filter("split = 'test'"), "abusive", "score")
    assert all(0 <= score <= 1 for _, score in test_scores)
    assert area_under_roc(test_scores) >= 0.75
    assert trained.quality.test_rows == len(test_scores)
    assert trained.quality.area_under_roc == pytest.approx(
        area_under_roc(test_scores), abs=0.01
    )


def test_held_out_verdicts_do_not_leak_into_scores(spark, sample_dir, trained):
    feeds = Feeds(spark, sample_dir)
    test_fqdns = [
        fqdn for [fqdn] in tuples(trained.scores.filter("split = 'test'"), "fqdn")
    ]
    opposite_verdict = F.expr(
        "CASE verdict WHEN 'abusive' THEN 'benign' WHEN 'benign' THEN 'abusive' END"
    )
    verdict_col = F.when(F.lower("fqdn").isin(test_fqdns), opposite_verdict).otherwise(
        F.col("verdict")
    )
    feeds.platform.verdicts = feeds.table("domain_verdicts").withColumn(
        "verdict", verdict_col
    )
    scores_df = training.train_classifier(
        feeds.platform, feeds.records(), may(29)
    ).scores
    assert dict(tuples(scores_df, "fqdn", "score")) == pytest.approx(
        dict(tuples(trained.scores, "fqdn", "score"))
    )


@pytest.mark.parametrize("abusive", [False, True])
def test_single_class_training_produces_constant_scores(spark, odd_dir, abusive):
    feeds = Feeds(spark, odd_dir)
    domains_df = make_string_df("fqdn", ["shop.xa", "flux.xa"]).withColumn(
        "abusive", F.lit(abusive)
    )
    features_df = abuse.with_abuse_features(
        domains_df, feeds.records(), feeds.table("brand_terms")
    )
    assert (
        tuples(abuse.predict(abuse.train(features_df), features_df), "score")
        == [(float(abusive),)] * 2
    )


@pytest.mark.parametrize(
    ("labels", "families"),
    [(["ab", "ba"], 1), (["ab", "ba", "a-very-long-name-24"], 2)],
)
def test_clustering_handles_fewer_distinct_shapes_than_clusters(labels, families):
    clustered_df = name_shapes.cluster_shapes(
        make_corpus_df(*({"fqdn": f"{label}.xa"} for label in labels))
    )
    assert len(set(tuples(clustered_df, "cluster_id"))) == families


def test_random_label_has_higher_surprisal_than_wordlike_label():
    training_df = make_string_df(
        "label", ["garden", "market", "harden", "marker", "parker"]
    )
    scores_df = name_language.score(
        make_string_df("label", ["garden", "marden", "xq7zkw", ""]), training_df
    )
    assert [
        row[1:] for row in tuples(scores_df, "surprise", "label", "in_training")
    ] == [
        ("marden", False),
        ("garden", True),
        ("xq7zkw", False),
    ]
