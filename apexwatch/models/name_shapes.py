"""K-means clustering of domain names by their lexical shape features."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.scratch import materialize
from apexwatch.session import run_concurrently

SHAPE_FEATURES = ["label_len", "hyphen_count", "vowel_ratio", "digit_ratio"]


def cluster_shapes(
    documents: DataFrame, num_clusters: int = 8, num_runs: int = 6
) -> DataFrame:
    """Assign each document a ``cluster_id`` by running k-means on its standardized shape features.

    Many names share a shape, so the model is fitted on distinct shapes weighted by their name counts.
    ``num_runs`` models are fitted concurrently with different seeds, and the one with the lowest cost is used.
    """
    documents = materialize(documents.select("tld", "fqdn", *SHAPE_FEATURES))
    count, *stats = documents.selectExpr(
        "count(*)", *(f"(avg({name}), stddev_pop({name}))" for name in SHAPE_FEATURES)
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(SHAPE_FEATURES, stats, strict=True)
        if stddev
    ]
    if not scaled:
        return documents.withColumn("cluster_id", F.lit(0))

    features = array_to_vector(F.array(*scaled))
    shapes = materialize(documents.groupBy(*SHAPE_FEATURES).count()).withColumn(
        "features", features
    )
    # The block solver fails when there are fewer distinct shapes than clusters.
    k_means = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster_id",
        tol=0.02,
        solver="row",
    )
    fit_jobs = (
        partial(k_means.fit, shapes, {k_means.seed: seed}) for seed in range(num_runs)
    )
    models = run_concurrently(documents.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(documents.withColumn("features", features)).drop(
        "features"
    )
