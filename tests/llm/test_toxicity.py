"""Tests for the toxicity classifier. The insults are made-up words."""

import zlib

import numpy as np
import pytest

from apexwatch.llm import queries
from apexwatch.llm.learning import sigmoid
from apexwatch.llm.tables import read_table
from apexwatch.llm.toxicity import risk_gradient, train_toxicity
from tests.llm.corpus import prose, make_text_df, with_conflicting_columns, write_corpus
from tests.support import make_df, tuples

INSULTS = ("zorgling", "zorglish", "zorglots", "Blarpface!")


def make_text(doc_id: int) -> str:
    """Generate document text, appending an insult when the ID is a multiple of five."""
    return f"{prose(doc_id, 30)} {INSULTS[doc_id % 4] if doc_id % 5 == 0 else ''}"


@pytest.mark.parametrize(
    ("weights", "corrected"), [([0.5, -1.0], False), ([6.0, -5.0], True)]
)
def test_risk_gradient_matches_finite_differences_with_and_without_non_negative_correction(
    weights, corrected
):
    toxic = np.arange(1000) < 100
    has_term = np.arange(1000) < 109
    prior = 0.3

    def objective(params: np.ndarray) -> float:
        scores = sigmoid(params[1] + params[0] * has_term)
        clean_risk = scores[~toxic].mean() - prior * scores[toxic].mean()
        assert (clean_risk < 0) == corrected
        return (
            -clean_risk
            if corrected
            else prior * (1 - scores[toxic]).mean() + clean_risk
        )

    expected = [
        (objective(weights + step) - objective(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(2)
    ]
    actual = risk_gradient(
        np.flatnonzero(has_term), np.zeros(109, int), toxic, prior, np.array(weights)
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_detects_unlabelled_toxic_documents_from_few_positive_labels():
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(900)]
    docs_df = with_conflicting_columns(
        make_text_df([*rows, rows[0], (None, "zorgling"), (-1, None), (-2, "")]),
        "toxic",
        "term",
    )
    positives_df = make_df(
        "doc_id BIGINT", [(doc_id,) for doc_id in (*range(0, 900, 15), 0, -1, None)]
    )
    model = train_toxicity(docs_df, positives_df, prior=0.2)

    toxic = [
        make_text(5),
        make_text(1015),
        "you ZORGLAND",
        f"{prose(1, 100_000)} blarpface",
    ]
    clean = [make_text(1001), prose(1, 100_000), None, ""]
    scores = tuples(
        make_text_df(enumerate(toxic + clean)).select(
            "doc_id", model.score("text").alias("score")
        )
    )
    assert [score > 0.7 for _, score in scores] == [True] * 4 + [False] * 4
    assert 0 < scores[-1][1] == scores[-2][1] < 0.2


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    documents = [{"doc_id": doc_id, "text": make_text(doc_id)} for doc_id in range(400)]
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(400)]
    results = []
    for flipped in (False, True):
        labels = [
            (doc_id, 1, int((doc_id % 5 == 0) ^ (flipped and held_out[doc_id])))
            for doc_id in range(400)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
        )
        results.append(tuples(queries.toxicity_scores(spark, data_dir)))
    assert results[0] == results[1]
    assert [(row[1], row[3]) for row in results[0]] == [
        (is_held_out, n % 5 == 0) for n, is_held_out in enumerate(held_out)
    ]


def test_held_out_accuracy_on_the_sample(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    labelled_pdf = scored_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert labelled_pdf.predicted[labelled_pdf.toxic == 1].mean() >= 0.6
    assert labelled_pdf.predicted[labelled_pdf.toxic == 0].mean() <= 0.02
