import pyarrow.parquet as pq
import pytest

from apexwatch.llm import queries
from apexwatch.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_contamination,
    flag_contaminated_documents,
)
from apexwatch.llm.tables import TABLE_SCHEMAS
from tests.llm.corpus import prose, make_text_df, with_conflicting_columns, words
from tests.support import make_df, tuples

# Synthetic questions.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and then meets {} at the gate. If {} then walks another {} {} to the river "
    "while {} waits at the gate, how far has {} walked in all?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 4, "miles", "Bob", "Alice"
)
SHORT_BENCHMARK_ITEM = "which planet has the most moons"
PLAIN_WORDS = words(5, 40)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, SHORT_BENCHMARK_ITEM),
    (3, " ".join(PLAIN_WORDS)),
    (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
]
BENCHMARK_ITEMS += [
    (5, "too short"),
    (6, None),
    (7, ""),
    (None, prose(77)),
    (9, SHORT_BENCHMARK_ITEM),
]

DOCUMENTS = [
    (1, f"{prose(1)} {BENCHMARK_ITEM} {prose(2)}"),
    (2, BENCHMARK_ITEM.upper().replace(" ", "\n ").replace(",", "")),
    (
        3,
        QUESTION_TEMPLATE.format(
            "Émile", "1,200.5", "km", "Dana", "Émile", "seven", "km", "Dana", "Émile"
        ),
    ),
    (
        4,
        QUESTION_TEMPLATE.format(
            "Carl", 3, "miles", "Dana", "Erik", 4, "hours", "Fay", "Gus"
        ),
    ),
    (5, f"{prose(3, 80_000)} {SHORT_BENCHMARK_ITEM}?"),
    (6, " ".join(PLAIN_WORDS[10:23])),
    (7, " ".join(PLAIN_WORDS[10:22])),
    (8, " ".join(str(number * number) for number in range(40))),
    *(
        (9, "too short"),
        (10, None),
        (11, ""),
        (12, prose(4)),
        (12, prose(4)),
        (None, prose(77)),
        (None, prose(77)),
    ),
]


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return with_conflicting_columns(
        make_df(TABLE_SCHEMAS["benchmark"], BENCHMARK_ITEMS), "words", "hash"
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        make_text_df(DOCUMENTS), "words", "hash", "start", "item_id"
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(shard_bytes=25_000)])
def test_detects_copies_and_consistent_substitutions(docs, benchmark_items, matching):
    matches_df = find_contamination(docs, benchmark_items, matching)
    assert tuples(
        matches_df, "doc_id", "item_id", "matched_words", "changed_slots"
    ) == [
        (None, None, 60, 0),
        (1, 1, 37, 0),
        (2, 1, 37, 0),
        (3, 1, 37, 9),
        (5, 2, 6, 0),
        (5, 9, 6, 0),
        (6, 3, 13, 0),
    ]


@pytest.mark.parametrize(
    "question",
    [
        "小明有{}个苹果，又买了{}个苹果，他现在一共有多少个苹果",
        "太郎は林檎を{}個持っていて、店で{}個買うと全部で何個",
    ],
    ids=["chinese", "japanese"],
)
def test_detects_embedded_questions_in_languages_without_spaces(question):
    benchmark_df = make_df(TABLE_SCHEMAS["benchmark"], [(1, question.format(3, 5))])
    passages = [
        question.format(3, 5),
        question.format(12, 40),
        question.format(3, 5)[:9],
    ]
    matches_df = find_contamination(
        make_text_df(
            (doc_id, f"例題{passage}解答") for doc_id, passage in enumerate(passages)
        ),
        benchmark_df,
    )
    assert tuples(matches_df, "doc_id", "changed_slots") == [(0, 0), (1, 2)]


def test_detects_slot_heavy_questions_with_substituted_values():
    # Synthetic questions.
    template = "{} has {} kg and {} has {} kg. How many kg do {} and {} have?"
    items = [
        (1, template.format("Tom", 3, "Mary", 5, "Tom", "Mary")),
        (2, "Convert 5 miles and 300 feet to meters"),
    ]
    passages = [
        template.format("Sam", 4, "Lucy", 7, "Sam", "Lucy"),
        "Convert 8 km and 20 yards to inches",
        "Sam has 4 kg and Lucy has 7 miles. How many hours do Erik and Fay have?",
        "Add 2 hours and 30 minutes to day",
    ]
    docs = make_text_df(
        (doc_id, f"{prose(1)} {passage} {prose(2)}")
        for doc_id, passage in enumerate(passages)
    )
    matches_df = find_contamination(docs, make_df(TABLE_SCHEMAS["benchmark"], items))
    assert tuples(
        matches_df, "doc_id", "item_id", "matched_words", "changed_slots"
    ) == [(0, 1, 17, 6), (1, 2, 8, 5)]


def test_substituted_numbers_require_question_text_and_do_not_mask_exact_matches():
    def join_numbers(numbers) -> str:
        return " ".join(map(str, numbers))

    # Synthetic questions.
    mean_prompt = "find the mean of the numbers"
    long_prompt = " ".join(PLAIN_WORDS[:14])
    benchmark_df = make_df(
        TABLE_SCHEMAS["benchmark"],
        [
            (1, f"{mean_prompt} {join_numbers(range(20))}"),
            (2, f"{long_prompt} {join_numbers(range(50, 70))}"),
        ],
    )
    passages = [
        f"{mean_prompt} {join_numbers(range(100, 120))}",
        join_numbers(range(100, 140)),
        f"a list of the numbers {join_numbers(range(100, 120))}",
        join_numbers([*range(14), *range(100, 106)]),
        f"{long_prompt} {join_numbers([*range(50, 54), *[0] * 16])}",
    ]
    matches_df = find_contamination(make_text_df(enumerate(passages)), benchmark_df)
    assert tuples(matches_df, "doc_id", "item_id", "matched_words") == [
        (0, 1, 26),
        (3, 1, 14),
        (4, 2, 18),
    ]


def test_flags_cover_every_row_and_ties_use_lowest_item_id(docs, benchmark_items):
    flags = tuples(
        flag_contaminated_documents(docs, benchmark_items),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    )
    assert len(flags) == len(DOCUMENTS)
    assert {
        (5, True, 2, 2),
        (4, False, 0, None),
        (10, False, 0, None),
        (None, True, 1, None),
    } <= set(flags)


def test_decontaminate_preserves_clean_rows(docs, benchmark_items):
    clean_df = decontaminate(docs, benchmark_items)
    assert tuples(clean_df) == tuples(docs.filter("doc_id IN (4, 7, 8, 9, 10, 11, 12)"))


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text.upper()
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    rows = tuples(pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    expected = [
        (doc_id, any(map(text.upper().__contains__, items))) for doc_id, text in rows
    ]
    assert (
        tuples(queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
