"""Compare the corpus queries with their DuckDB reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from apexwatch.llm import queries, queries_sql
from apexwatch.llm.tables import TABLE_SCHEMAS
from tests.llm.corpus import prose, write_corpus
from tests.support import assert_same_rows, run_sql

# The credentials are synthetic test data.
TEXTS = [
    None,
    "",
    " \t\n",
    "One two",
    "one\x0bTWO",
    "É é",
    prose(1),
    prose(1),
    f"{prose(1)} More.",
    prose(2, 3000),
]
TEXTS += [
    f"Token = '{'0a' * 16}' secret:short AKIA{'X' * 12} AKIA{'X' * 11}",
    "password=token=12345678",
]
URLS = [
    None,
    "",
    "example.org/es/",
    "http://ORG/",
    "http://a.Example.org/en/12?x",
    "http://notexample.org/es/1",
]
URLS += [
    "x://com/de/#://org/",
    "http://a.com/fr/",
    "http://a.org",
    "http://a.org?/es/",
    "http://É.com:80/de/",
]
PAYLOADS = [None, "", "x" * 99, "é" * 50, prose(3)]
VECTORS = [
    None,
    [],
    [0, 0],
    [1, None],
    [1, math.nan],
    [1, math.inf],
    [1, 0],
    [1, 0],
    [1, 0.3],
    [1, 0.6],
    [1, 0, 0],
]


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    sources = [None, "", "a", "B", "é"]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": n, "text": text, "source": sources[n % 5]}
            for n, text in enumerate(TEXTS)
        ],
        pages=[
            (page_id, url, PAYLOADS[page_id % 5]) for page_id, url in enumerate(URLS)
        ],
        embeddings=[
            (vector_id, vector, vector_id % 2)
            for vector_id, vector in enumerate(VECTORS)
        ],
    )


def rule_verdicts(spark, data_dir):
    return queries.url_verdicts(spark, data_dir).withColumn(
        "verdict", F.expr("nvl2(rule, verdict, NULL)")
    )


SQL_BY_QUERY = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
    queries.warc_revisits: queries_sql.ARCHIVED_PAYLOADS,
    queries.source_mix: queries_sql.SOURCE_TARGETS,
    queries.secret_spans: queries_sql.SECRET_COUNTS,
    rule_verdicts: queries_sql.URL_VERDICTS,
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(SQL_BY_QUERY[query], data_dir, TABLE_SCHEMAS)
    assert expected.num_rows > 0
    assert_same_rows(
        query(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )
