import pytest
from pyspark.sql import functions as F

from apexwatch.llm.quality import (
    QualityModel,
    filter_by_quality,
    score_quality,
    extract_host_and_path,
    train_quality,
)
from apexwatch.llm.queries import SITE_COLUMNS
from apexwatch.llm.tables import read_table
from tests.llm.corpus import junk, prose, make_text_df, with_conflicting_columns
from tests.support import make_df, tuples

PAGES_SCHEMA = "doc_id BIGINT, text STRING, url STRING"


class StubLikelihoodModel(QualityModel):
    """Stub model that parses each text as its log-likelihood ratio."""

    def evidence(self, text):
        return F.col(text).cast("double")


def test_ambiguous_text_uses_site_prior_with_shrinkage_for_sparse_sites():
    site_counts = {f"good{n}.net/{path}": (38, 2) for n in range(4) for path in "ab"}
    site_counts |= {f"bad{n}.net/{path}": (2, 38) for n in range(2) for path in "ab"}
    site_counts |= {"good0.net/forum": (8, 32), "tiny.net/a": (0, 1)}
    rows = [
        (0, log_ratio, f"http://{site}/page")
        for site, (n_good, n_bad) in site_counts.items()
        for log_ratio in ["9"] * n_good + ["-9"] * n_bad
    ]
    ambiguous = [
        "good0.net/a",
        "good1.net/new",
        "new.net/a",
        "tiny.net/a",
        "bad1.net/new",
        "bad0.net/a",
    ]
    rows += [
        (doc_id, "0", f"http://{site}/x")
        for doc_id, site in enumerate([*ambiguous, "good0.net/forum"], 1)
    ]
    rows += [(8, "9", "http://bad0.net/a/x"), (9, "-9", "http://good0.net/a/x")]
    scored_df = score_quality(
        make_df(PAGES_SCHEMA, rows),
        StubLikelihoodModel(None, 0.5),
        *extract_host_and_path("url"),
    )
    quality = dict(tuples(scored_df.filter("doc_id > 0"), "doc_id", "quality"))

    assert (
        0.9 < quality[1]
        and quality[1] > quality[2] > quality[3] > quality[4] > quality[5] > quality[6]
    )
    assert (
        quality[3] == pytest.approx(0.58, abs=0.08)
        and quality[4] > 0.2
        and quality[6] < 0.12
    )
    assert quality[7] < 0.4
    assert quality[8] > 0.99 and quality[9] < 0.01


def test_filter_keeps_high_quality_rows_with_nulls_duplicates_and_conflicting_columns():
    train_df = make_text_df(
        (doc_id, (junk, prose)[doc_id % 2](doc_id)) for doc_id in range(120)
    )
    labels_df = make_df(
        "doc_id BIGINT, quality INT",
        [*((n, n % 2) for n in range(120)), (None, 1), (1, None), (1, 1)],
    )
    model = train_quality(
        with_conflicting_columns(train_df, "quality", "features"), labels_df
    )
    good_rows = [
        (None, prose(500), None),
        (1, prose(501), "x"),
        (1, prose(501), "x"),
        (2, prose(502, 100_000), "http://a/"),
    ]
    bad_rows = [
        (3, junk(503), None),
        (4, None, "http://a/"),
        (5, "", "http://a/"),
        (6, " \n", None),
    ]
    bad_rows += [(7, f"{prose(504)} {junk(504, 50_000)}", "http://a/")]
    docs_df = with_conflicting_columns(
        make_df(PAGES_SCHEMA, good_rows + bad_rows), "host", "path", "keep", "evidence"
    )
    assert tuples(filter_by_quality(docs_df, model, *extract_host_and_path("url"))) == [
        (*row, *["extra"] * 5) for row in good_rows
    ]


def test_model_trained_without_labels_gives_neutral_scores_and_keeps_all_rows():
    docs_df = make_df(
        PAGES_SCHEMA, [(1, prose(1), "http://a/"), (2, junk(2), "http://b/")]
    )
    model = train_quality(docs_df, make_df("doc_id BIGINT, quality INT", []))
    assert (
        tuples(
            score_quality(docs_df, model, *extract_host_and_path("url")),
            "quality",
            "keep",
        )
        == [(0.5, True)] * 2
    )


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    scored_df = score_quality(
        docs_df,
        train_quality(docs_df, labels_df.filter("doc_id % 2 = 0")),
        *SITE_COLUMNS,
    )
    held_out_df = scored_df.select("doc_id", "keep").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    accuracy_df = held_out_df.groupBy("quality").agg(
        F.expr("avg(int(int(keep) = quality))")
    )
    assert all(accuracy >= 0.97 for _, accuracy in tuples(accuracy_df))
