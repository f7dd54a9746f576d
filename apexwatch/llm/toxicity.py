"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation provides confirmed toxic examples but few confirmed clean ones. Given the class prior, the negative-class
risk is estimated as the risk on unlabelled documents minus the prior-weighted risk on toxic ones. Overfitting
drives this estimate below zero, so training switches to gradient ascent whenever that happens (Kiryo et
al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

Terms are words and their prefix stems, which generalise to unseen inflections. Features are binary (term presence),
so toxic terms are not diluted in long texts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.llm.frames import hash_sample
from apexwatch.llm.learning import minimize_adam, sigmoid
from apexwatch.llm.text import distinct, list_array, split_words, text_udf
from apexwatch.scratch import materialize, release

STEM_LENGTHS = (4, 5, 6, 7)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and model hyperparameters.

    A term is selected if it is over-represented in toxic documents by a log-likelihood ratio of at least
    ``min_evidence`` and its estimated precision is at least ``min_precision``. Each step masks a ``dropout``
    fraction of term occurrences, so that stems learn to be predictive without the full word.
    """

    max_toxic: int = 3_000
    max_unlabelled: int = 9_000
    max_terms: int = 20_000
    min_evidence: float = 5.0
    min_precision: float = 0.5
    dropout: float = 0.3
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per term. Stems end in ``*``."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where higher is more toxic.

        Null and empty texts score as clean, and long texts are not truncated. The score depends only on the
        text, so identical texts get identical scores. Duplicate rows are preserved.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, term_ids = _match_known_terms(self.terms, texts)
            return pa.array(
                sigmoid(
                    self.bias + np.bincount(rows, self.weights[term_ids], len(texts))
                ),
                pa.float64(),
            )

        return text_udf(score_batch, "double")(text)


def train_toxicity(
    docs: DataFrame,
    toxic: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``), with confirmed positives listed in ``toxic`` (``doc_id``).

    ``prior`` is the fraction of all ``docs`` that are toxic, confirmed or not. Positive and unlabelled documents
    are sampled by id hash. Null ids are dropped and ids are deduplicated. If there are no confirmed positives or
    no discriminative terms, as with an empty table, every text scores ``prior``.
    """
    ids = docs.select("doc_id").dropna().distinct()
    positives = hash_sample(
        ids.join(toxic.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        config.max_toxic,
    )
    unlabelled = hash_sample(ids, "doc_id", config.max_unlabelled)
    sampled_ids = positives.withColumn("toxic", F.lit(True)).union(
        unlabelled.withColumn("toxic", F.lit(False))
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id"
    )
    sample = materialize(
        sampled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    terms = _select_terms(sample, prior, config)
    encoded_terms = text_udf(partial(_encode_terms, terms), "array<int>")("text")
    examples = sample.select("doc_id", "toxic", encoded_terms.alias("terms")).toArrow()
    release(sample)
    examples = examples.sort_by(
        [("doc_id", "ascending"), ("toxic", "ascending")]
    ).combine_chunks()
    initial_weights = np.r_[
        np.zeros(len(terms)), np.log((prior + 1e-9) / (1 - prior + 1e-9))
    ]
    if not terms:
        return ToxicityModel(terms, initial_weights[:-1], initial_weights[-1])
    rows = pc.list_parent_indices(examples["terms"]).to_numpy()
    term_ids = pc.list_flatten(examples["terms"]).to_numpy()
    is_toxic = examples["toxic"].to_numpy()
    rng = np.random.default_rng(0)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        keep_mask = rng.random(len(rows)) >= config.dropout
        return risk_gradient(
            rows[keep_mask], term_ids[keep_mask], is_toxic, prior, weights
        )

    fitted_weights = minimize_adam(
        compute_gradient, initial_weights, config.steps, rate=0.1
    )
    return ToxicityModel(terms, fitted_weights[:-1], fitted_weights[-1])


def risk_gradient(
    rows: np.ndarray,
    term_ids: np.ndarray,
    is_toxic: np.ndarray,
    prior: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under the sigmoid loss. The last weight is the bias.

    Example ``rows[i]`` contains term ``term_ids[i]``. Examples where ``is_toxic`` is false are unlabelled.
    """
    scores = sigmoid(weights[-1] + np.bincount(rows, weights[term_ids], len(is_toxic)))
    positive_coefs = prior * is_toxic / np.count_nonzero(is_toxic)
    negative_coefs = ~is_toxic / np.count_nonzero(~is_toxic) - positive_coefs
    score_grad = (
        negative_coefs - positive_coefs
        if negative_coefs @ scores >= 0
        else -negative_coefs
    )
    logit_grad = score_grad * scores * (1 - scores)
    l1_grad = 0.02 / np.count_nonzero(~is_toxic) * np.sign(weights[:-1])
    return np.r_[
        np.bincount(term_ids, logit_grad[rows], len(weights) - 1) + l1_grad,
        logit_grad.sum(),
    ]


def _select_terms(sample: DataFrame, prior: float, config: TrainingConfig) -> list[str]:
    class_sizes = dict(sample.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return []
    term_counts = (
        sample.select(
            "toxic",
            F.explode(text_udf(_extract_all_terms, "array<string>")("text")).alias(
                "term"
            ),
        )
        .groupBy("term")
        .agg(
            F.expr("count_if(toxic) AS toxic"),
            F.expr("count_if(NOT toxic) AS unlabelled"),
        )
    )
    pooled_rate = F.expr("toxic + unlabelled") / sum(class_sizes.values())
    rates = {
        "toxic": F.col("toxic") / class_sizes[True],
        "unlabelled": F.col("unlabelled") / class_sizes[False],
    }
    llr = sum(
        F.coalesce(F.col(name) * F.log(rate / pooled_rate), F.lit(0.0))
        for name, rate in rates.items()
    )
    meets_precision = (
        prior * rates["toxic"] >= config.min_precision * rates["unlabelled"]
    )
    candidates = term_counts.filter(meets_precision & (llr >= config.min_evidence))
    return [
        row.term
        for row in candidates.orderBy(llr.desc(), "term").take(config.max_terms)
    ]


def _extract_words_and_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return normalised lower-case words, then one array per stem length, with nulls where a word is too short."""
    words = pc.utf8_lower(pc.replace_substring_regex(vocabulary, r"[^\pL\pM\pN]+", ""))
    lengths = pc.utf8_length(words)
    terms = [pc.if_else(pc.greater(lengths, 0), words, None)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 2**31 - 1, "*")
        terms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return terms


def _distinct_occurrences(
    rows: np.ndarray, codes: np.ndarray, term_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term id) pairs as two arrays.

    ``term_lookup`` has one column of term ids per vocabulary entry, with -1 where there is no term.
    """
    has_term = (term_lookup >= 0).any(axis=0)[codes]
    term_ids = term_lookup[:, codes[has_term]]
    return np.divmod(
        distinct(((rows[has_term].astype(np.int64) << 32) + term_ids)[term_ids >= 0]),
        1 << 32,
    )


def _match_known_terms(
    known: list[str], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    term_lookup = pc.index_in(
        pa.concat_arrays(_extract_words_and_stems(words.vocabulary)),
        pa.array(known, texts.type),
    )
    return _distinct_occurrences(
        words.rows,
        words.codes,
        term_lookup.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1),
    )


def _encode_terms(known: list[str], texts: pa.Array) -> pa.Array:
    rows, term_ids = _match_known_terms(known, texts)
    return list_array(
        term_ids.astype(np.int32), np.bincount(rows, minlength=len(texts))
    )


def _extract_all_terms(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    encoded = pa.concat_arrays(
        _extract_words_and_stems(words.vocabulary)
    ).dictionary_encode()
    term_lookup = (
        encoded.indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    )
    rows, term_ids = _distinct_occurrences(words.rows, words.codes, term_lookup)
    return list_array(
        encoded.dictionary.take(term_ids), np.bincount(rows, minlength=len(texts))
    )
