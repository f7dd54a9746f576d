"""Training and batch inference jobs for the abuse classifier."""

import logging
import uuid
from dataclasses import asdict
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from apexwatch.environment import Platform
from apexwatch.models import abuse
from apexwatch.plans.bulk_dns import JOB_BY_BASIS
from apexwatch.plans.context import JobError, JobRun, job
from apexwatch.scratch import materialize
from apexwatch.storage.ledger import JobResult

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 3


class TrainingResult(NamedTuple):
    """A saved model's path, its holdout metrics, and its scores for all labelled domains."""

    model_path: str
    quality: abuse.EvaluationMetrics
    scores: DataFrame


def train_classifier(
    platform: Platform,
    records_df: DataFrame,
    day: date,
    held_out_days: int = HOLDOUT_DAYS,
) -> TrainingResult:
    """Train on the domains reported before the last ``held_out_days``, and evaluate on those reported since.

    All domains are scored with the reloaded model, so the reported metrics reflect the saved artifact.
    """
    labels_df = materialize(
        abuse.labelled_names(platform.verdicts, day - timedelta(held_out_days - 1))
    )
    features_df = materialize(
        abuse.with_abuse_features(labels_df, records_df, platform.brand_terms)
    )
    artifact_dir = platform.lake.root / "models" / f"abuse-{day}-{uuid.uuid4().hex}"
    model_path = (artifact_dir / "model").path
    abuse.train(features_df.filter("split = 'train'")).save(model_path)

    scores_df = abuse.predict(
        LogisticRegressionModel.load(model_path), features_df
    ).select(*labels_df.columns, "score")
    metrics = abuse.evaluate(scores_df.filter("split = 'test'"))
    artifact_dir.create_json("quality.json", asdict(metrics))
    log.info("saved %s: %s", model_path, metrics)
    return TrainingResult(model_path, metrics, scores_df)


@job("abuse_classifier", follows=[*JOB_BY_BASIS.values()])
def retrain_classifier(run: JobRun, held_out_days: int = HOLDOUT_DAYS) -> JobResult:
    """Train the abuse classifier on the verdicts and stored history, save it, and report its evaluation metrics."""
    result = train_classifier(
        run.platform, run.lake.history.by_apex.read(), run.day, held_out_days
    )
    return JobResult(
        result.scores.count(),
        details={"model": result.model_path, **asdict(result.quality)},
    )


@job("classify_domains", follows=[*JOB_BY_BASIS.values(), retrain_classifier])
def classify_domains(run: JobRun) -> JobResult:
    """Predict each current domain's abuse probability with the latest model trained on or before the run date."""
    lake = run.lake
    training_attempts = lake.ledger.attempts(retrain_classifier.name)
    model_paths = [
        attempt.details["model"]
        for attempt in training_attempts
        if attempt.status == "ok" and attempt.partition_date <= run.day
    ]
    if not model_paths:
        raise JobError(f"{retrain_classifier.name} has not saved a model yet")

    domains_df = materialize(
        lake.corpus.current().selectExpr("lower(fqdn) AS fqdn").distinct()
    )
    features_df = abuse.with_abuse_features(
        domains_df, lake.history.by_apex.read(), run.platform.brand_terms
    )
    scores_df = abuse.predict(
        LogisticRegressionModel.load(model_paths[-1]), features_df
    )
    return JobResult(
        lake.abuse_scores.replace(scores_df).count(), details={"model": model_paths[-1]}
    )
