import pytest

from apexwatch.llm.mixing import assign_round_robin_weights, plan_mix
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, get_physical_plan, tuples

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
BUDGETS = (0.25, 1.0, 9.0)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents from four sources of 100, 6,000, 2,000 and 900 words, weighted 5, 2, 1 and 5 respectively."""
    sources = [""] * 10 + ["B"] * 600 + ["a"] * 200 + [None] * 90
    rows = [
        (doc_id, "word\t" * (5 + 10 * (doc_id % 2)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, "a"), (-2, "", "B"), (-3, " \n", "")]
    return with_conflicting_columns(
        make_df(DOCUMENTS_SCHEMA, rows), "key", "size", "position", "row", "threshold"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_round_robin_weights(docs, (5, 2, 1)), BUDGETS)


@pytest.fixture(scope="module")
def report(mix):
    return mix.report().toPandas().fillna({"source": "null"})


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(report):
    targets = report.groupby(["budget", "source"]).target.first()
    assert dict(targets[0.25]) == pytest.approx(
        {"": 300, "B": 487.5, "a": 243.75, "null": 1218.75}
    )
    assert dict(targets[1.0]) == pytest.approx(
        {"": 300, "B": 4000, "a": 2000, "null": 2700}
    )
    assert dict(targets[9.0]) == pytest.approx(
        {"": 300, "B": 18000, "a": 6000, "null": 2700}
    )


def test_each_source_is_within_half_a_document_of_its_target(report):
    by_source = report.groupby(["budget", "source"])
    assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 8
    assert (
        report.taken == report["size"] * report.copies
    ).all() and report.copies.max() == 3
    assert (
        report[report.doc_id < 0][["size", "copies"]].to_numpy().tolist()
        == [[0, 0]] * 9
    )


def test_smaller_budget_samples_subset_of_larger_budget(report):
    copies = report.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies[0.25] <= copies[1.0]).all() and (copies[1.0] <= copies[9.0]).all()


def test_sampling_avoids_sorting_and_is_independent_of_partitioning(docs, mix, report):
    plan = get_physical_plan(mix.take(docs))
    assert not any(
        operator in plan for operator in ("Sort", "hashpartitioning", "Python")
    )
    sampled_df = mix.take(docs.repartition(5))
    assert sampled_df.columns == [*docs.columns, "epoch"]
    budget_report = report[report.budget == 1.0]
    expected = [
        (row.doc_id, epoch + 1, "extra")
        for row in budget_report.itertuples()
        for epoch in range(row.copies)
    ]
    assert tuples(sampled_df, "doc_id", "epoch", "key") == sorted(expected)


def test_duplicate_and_null_ids_are_sampled_together_and_long_texts_are_not_truncated():
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "y"),
        (None, "d", "y"),
        (2, "w " * 200_000, "unweighted"),
    ]
    weights_df = make_df(
        "source STRING, weight DOUBLE", [("x", 2.0), ("y", 1.0), ("absent", 9.0)]
    )
    report_df = plan_mix(
        make_df(DOCUMENTS_SCHEMA, [*rows, (3, None, "blank")]), weights_df
    ).report()
    expected = [
        (None, 1, 3),
        (None, 1, 3),
        (1, 2, 6),
        (1, 2, 6),
        (2, 200_000, 0),
        (3, 0, 0),
    ]
    assert tuples(report_df, "doc_id", "size", "taken") == expected
