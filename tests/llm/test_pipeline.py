from pathlib import Path
from urllib.parse import urlsplit

import pytest

import corpus_pipeline
from apexwatch.llm import queries
from apexwatch.llm.tables import TABLE_SCHEMAS
from apexwatch.operators import joins
from apexwatch.scratch import materialize, new_scratch_path
from tests.llm.corpus import junk, prose, with_conflicting_columns, write_corpus
from tests.support import NO_BROADCAST_CONFIG, make_df, settings, tuples

BENCHMARK_ITEM = prose(900, 30)
TEXTS = [
    *((doc_id, prose(doc_id)) for doc_id in range(60)),
    *((doc_id, junk(doc_id)) for doc_id in range(60, 90)),
    *((100, prose(0)), (101, f"{prose(1)} Again."), (2, prose(2))),
    (102, f"{prose(102)} {BENCHMARK_ITEM}"),
    (103, f"{prose(103)} password=made-up-for-this-test"),
    *((104, None), (105, ""), (106, prose(106, 30_000)), (None, prose(107))),
]
DOCUMENTS = [
    (
        doc_id,
        text,
        ("en", None)[index % 2],
        ("a", "b", None)[index % 3],
        text and len(text) or None,
    )
    for index, (doc_id, text) in enumerate(TEXTS)
]
LABELS = [(doc_id, int(doc_id < 60), 0) for doc_id in range(0, 90, 2)]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


def test_each_stage_produces_expected_output_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    data_dir = write_corpus(tmp_path, labels=LABELS, benchmark=[(1, BENCHMARK_ITEM)])
    results = [
        with_conflicting_columns(
            make_df(TABLE_SCHEMAS["documents"], DOCUMENTS), "row", "keep", "size", "key"
        )
    ]
    with settings(NO_BROADCAST_CONFIG):
        for _, stage in corpus_pipeline.STAGES:
            results.append(materialize(stage(spark, results[-1], data_dir)))
    assert [df.columns for df in results[1:]] == [results[0].columns] * 4 + [
        [*results[0].columns, "epoch"]
    ]

    filtered, deduplicated, decontaminated, redacted, mixed = map(tuples, results[1:])
    assert [row[0] for row in filtered] == [
        None,
        0,
        1,
        2,
        *range(2, 60),
        100,
        101,
        102,
        103,
        106,
    ]
    assert [row[0] for row in deduplicated] == [None, *range(60), 102, 103, 106]
    assert [row[0] for row in decontaminated] == [None, *range(60), 103, 106]
    [changed_row] = set(redacted) - set(decontaminated)
    assert (changed_row[1], changed_row[4], len(redacted)) == (
        text := f"{prose(103)} password=[SECRET]",
        len(text),
        len(decontaminated),
    )
    assert {row[:-1] for row in mixed} <= set(redacted) and {
        row[-1] for row in mixed
    } == {1, 2, 3}


def test_run_leaves_only_final_output_in_scratch_dir(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=DOCUMENTS, labels=LABELS, benchmark=[(1, BENCHMARK_ITEM)]
    )
    scratch_dir = Path(urlsplit(new_scratch_path(spark, "unused")).path).parent
    existing_paths = set(scratch_dir.glob("*"))
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
    assert (
        set()
        < {doc_id for [doc_id] in tuples(mixed_df, "doc_id")}
        <= {None, *range(60), 103, 106}
    )


def test_pipeline_handles_empty_corpus(spark, empty_dir):
    mixed_df = corpus_pipeline.run(spark, empty_dir)
    assert (mixed_df.columns, mixed_df.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "epoch"],
        0,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.warc_revisits,
        queries.source_mix,
        queries.url_verdicts,
        queries.embedding_duplicates,
        queries.near_duplicates,
        queries.benchmark_leaks,
        queries.secret_spans,
        queries.page_texts,
        queries.toxicity_scores,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
