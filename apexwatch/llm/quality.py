"""Score document quality with hierarchical empirical Bayes.

A logistic regression on text style features gives each document a likelihood ratio. The prior is the mean quality
of the other documents with the same host and path. That mean is shrunk toward the rest of the host, and the host
toward the corpus, with more shrinkage for smaller groups. The shrinkage strength is estimated from the
between-site variance (Bühlmann and Gisler, "A course in credibility theory", 2005, chapter 6).

Only the model is fitted on a sample. Site statistics are aggregated over all documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.llm.frames import null_safe_key, hash_sample, exclude_documents
from apexwatch.llm.learning import sigmoid
from apexwatch.llm.text import list_array, shingle_sets, split_words, text_udf
from apexwatch.operators.joins import lookup_join
from apexwatch.scratch import materialize

MAX_TRAINING_ROWS = 20_000

# Word shape patterns. The fraction of a text's words that match each pattern is a feature.
WORD_SHAPES = {
    "plain": r"^[\pL\pM'’-]+[.,;:!?]?$",
    "shouted": r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "with a digit": r"[0-9]",
    "with a symbol": r"[#$%&*+<=>@^_|~{}\\]",
    "with piled punctuation": r"[[:punct:]]{2}",
    "without a letter": r"^\PL*$",
    "ending a sentence": r"[.!?]$",
    "short": r"^.{1,3}$",
}

# Clip the prior so that site statistics alone cannot determine a document's score.
PRIOR_LIMITS = (0.02, 0.98)

_STRENGTH_LIMITS = (1.0, 1e6)


@dataclass(frozen=True)
class QualityModel:
    """Weights that map ``text_features`` to a log-likelihood ratio, and the positive rate in the training data."""

    weights: np.ndarray
    base_rate: float

    def evidence(self, text: Column | str) -> Column:
        """Return the log-likelihood ratio of high versus low quality, or null for a text with no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = text_features(texts)
            return pa.array(features @ self.weights, mask=features[:, 0] == 0)

        return text_udf(score_batch, "double")(text)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: an intercept, word shape, length and repetition features, and their square roots.

    Texts with no words get a row of zeros.
    """
    words = split_words(texts)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        prefix_sums = np.r_[0, np.cumsum(word_values)]
        return np.diff(prefix_sums[np.r_[0, np.cumsum(words.counts)]]) / np.maximum(
            words.counts, 1
        )

    def mean_from_vocab(vocab_values: pa.Array) -> np.ndarray:
        return mean_per_text(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    shape_ratios = [
        mean_from_vocab(pc.match_substring_regex(words.vocabulary, pattern))
        for pattern in WORD_SHAPES.values()
    ]
    word_length = (
        mean_from_vocab(pc.min_element_wise(pc.utf8_length(words.vocabulary), 20)) / 20
    )
    adjacent_repeat_ratio = mean_per_text(
        (np.diff(words.codes, prepend=-1) == 0) & (np.diff(words.rows, prepend=-1) == 0)
    )
    trigram_repeat_ratio = 1 - np.array(
        [len(trigrams) for trigrams in shingle_sets(words, 3)]
    ) / np.maximum(words.counts - 2, 1)
    features = np.column_stack(
        [*shape_ratios, word_length, adjacent_repeat_ratio, trigram_repeat_ratio]
    )
    return (
        np.column_stack([np.ones(len(texts)), features, np.sqrt(features)])
        * (words.counts > 0)[:, None]
    )


def train_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit the model on at most ``max_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Other labels and texts with no words are ignored. If either class has no examples, all weights are zero.
    """
    sampled_labels = hash_sample(
        labels.select("doc_id", "quality").filter("quality IN (0, 1)"),
        "doc_id",
        max_rows,
    )
    features = text_udf(_feature_lists, "array<double>")("text").alias("features")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", features)
    )
    sample = hash_sample(examples, "doc_id", max_rows).toArrow()

    num_features = text_features(pa.array([""])).shape[1]
    inputs = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, num_features)
    inputs, targets = (
        inputs[inputs[:, 0] > 0],
        sample["quality"].to_numpy()[inputs[:, 0] > 0],
    )
    base_rate = (targets.sum() + 1) / (len(targets) + 2)
    if len(set(targets)) < 2:
        return QualityModel(np.zeros(num_features), float(base_rate))
    weights = _fit_logistic_regression(inputs, targets)
    weights[0] -= np.log(base_rate / (1 - base_rate))
    return QualityModel(weights, float(base_rate))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``evidence``, ``host_prior``, ``path_prior``, posterior ``quality`` and ``keep``.

    A null host or path is treated as a regular site. Null and blank texts get quality 0 and are excluded from site
    statistics. Long texts are not truncated. ``threshold`` is inclusive. Each input row produces one output row, even
    if its id is null or duplicated, and empty input produces empty output. Other columns are ignored.
    """
    site_keys = [null_safe_key(host).alias("host"), null_safe_key(path).alias("path")]
    scored_docs = materialize(
        docs.select("doc_id", *site_keys, model.evidence("text").alias("evidence"))
    )
    scored_docs = scored_docs.withColumn("alone", _posterior(F.lit(model.base_rate)))
    # Leave-one-out prior: subtract the document's own score from its path totals to avoid counting its text twice.
    prior = F.expr(
        "(documents * mean - alone + strength * host_prior) / (documents - 1 + strength)"
    )
    min_prior, max_prior = map(F.lit, PRIOR_LIMITS)
    return (
        lookup_join(scored_docs, _site_priors(scored_docs), ["host", "path"], "left")
        .withColumn(
            "path_prior",
            F.when(prior.isNotNull(), F.least(F.greatest(prior, min_prior), max_prior)),
        )
        .withColumn(
            "quality",
            F.round(F.coalesce(_posterior(F.col("path_prior")), F.lit(0.0)), 12),
        )
        .withColumn("keep", F.col("quality") >= threshold)
        .select("doc_id", "quality", "keep", "evidence", "host_prior", "path_prior")
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop every document whose id has a row rejected by ``score_quality``, preserving all columns."""
    return exclude_documents(
        docs, score_quality(docs, model, host, path, threshold).filter("NOT keep")
    )


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory, the two levels of the site hierarchy."""
    pattern = "://([^/?#]*)(/[^/?#]*/)?"
    return F.lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def _posterior(prior: Column) -> Column:
    return prior / (prior + (1 - prior) * F.exp(-F.col("evidence")))


def _site_priors(scored_docs: DataFrame) -> DataFrame:
    """Compute each path's ``documents`` count, ``mean`` score, ``host_prior`` and shrinkage ``strength``."""
    path_stats = materialize(
        scored_docs.filter("evidence IS NOT NULL")
        .groupBy("host", "path")
        .agg(
            F.expr("double(count(*)) AS documents"),
            F.expr("avg(alone) AS mean"),
            F.expr("var_pop(alone) AS spread"),
        )
    )
    pooled_variance = F.expr("try_divide(sum(documents * spread), sum(documents - 1))")
    within_variance = path_stats.agg(
        F.coalesce(pooled_variance, F.var_pop("mean"), F.lit(0.0))
    ).first()[0]
    path_strength, _ = _estimate_prior_strength(
        path_stats.selectExpr("host AS parent", "documents AS weight", "mean"),
        within_variance,
    )

    # A path's effective sample size in its host's estimate is at most `path_strength`, regardless of document count.
    path_stats = path_stats.withColumn("strength", F.lit(path_strength))
    path_stats = path_stats.withColumn(
        "weight", F.expr("documents * strength / (documents + strength)")
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.expr("sum(weight) AS total"), F.expr("sum(weight * mean) AS good")
        )
    )
    host_means = host_stats.selectExpr(
        "0 AS parent", "total AS weight", "good / total AS mean"
    )
    host_strength, corpus_mean = _estimate_prior_strength(host_means, within_variance)

    other_paths_weight = F.expr("total - weight")
    other_paths_sum = F.expr("good - weight * mean")
    host_prior = (other_paths_sum + host_strength * corpus_mean) / (
        other_paths_weight + host_strength
    )
    with_host_prior = lookup_join(path_stats, host_stats, ["host"]).withColumn(
        "host_prior", host_prior
    )
    return materialize(
        with_host_prior.select(
            "host", "path", "documents", "mean", "strength", "host_prior"
        )
    )


def _estimate_prior_strength(
    groups: DataFrame, within_variance: float
) -> tuple[float, float]:
    """Return the prior strength of a ``parent``'s mean, as a pseudo-count of documents, and the overall mean.

    The strength is a method-of-moments estimate: the within-group variance divided by the variance between
    sibling groups, corrected for sampling noise.
    """
    parent_stats = groups.groupBy("parent").agg(
        F.expr("count(*) - 1 AS freedom"),
        F.expr("sum(weight) AS total"),
        F.expr("sum(weight * mean) AS good"),
        F.expr("sum(weight * mean * mean) AS squares"),
        F.expr("sum(weight * weight) AS concentration"),
    )
    excess_sum_squares = F.expr(
        "sum(squares - good * good / total)"
    ) - within_variance * F.sum("freedom")
    between_variance, mean = parent_stats.agg(
        F.try_divide(
            excess_sum_squares,
            F.expr("sum(if(freedom > 0, total - concentration / total, 0))"),
        ),
        F.expr("coalesce(sum(good) / sum(total), 0)"),
    ).first()
    lower, upper = _STRENGTH_LIMITS
    return (
        min(max(within_variance / between_variance, lower), upper)
        if between_variance and between_variance > 0
        else upper
    ), mean


def _feature_lists(texts: pa.Array) -> pa.Array:
    features = text_features(texts)
    return list_array(features.ravel(), [features.shape[1]] * len(texts))


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.02, steps: int = 25
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + l2_penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + l2_penalty * weights
        )
    return weights
