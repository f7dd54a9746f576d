"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import hashlib
import random
from itertools import permutations

import numpy as np
import pytest

from apexwatch.llm import queries, randomness
from apexwatch.llm.secret_scan import calibrate_scanner
from apexwatch.llm.text import CHUNK_BYTES
from tests.llm.corpus import prose, make_text_df, with_conflicting_columns, write_corpus
from tests.support import settings, tuples

IDENTIFIER_WORDS = "Cart Invoice Render Token Parser Widget Stock Ledger Route Button Shadow Theme Price".split()


def keys(encoding: str, length: int, count: int = 1) -> list[str]:
    rng = random.Random(length)
    return [
        "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))
        for _ in range(count)
    ]


@pytest.mark.parametrize("encoding", randomness.ALPHABETS)
def test_random_token_rejection_rate_is_close_to_significance_level(encoding):
    tokens = keys(encoding, 400, 600)
    assert randomness.infer_encoding(tokens[0]) == encoding
    for p_values in randomness.run_randomness_tests(tokens, encoding).values():
        assert 0.015 < np.mean(p_values < 0.05) < 0.09


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("00000000ffffffff" * 3, "symbol uniformity"),
        ("9081726354453627" * 3, "kind uniformity"),
        ("08192a3b4c5d6e7f" * 3, "runs"),
        ("0123456789abcdef" * 3, "serial correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    assert randomness.run_randomness_tests([token], "hex")[test][0] < 0.001


def test_known_pattern_spans_use_code_point_offsets(spark, tmp_path):
    digest = keys("hex", 32)[0]
    cases = [
        (f"😀é API_key\" : '{digest}", "assign:15:47,hex:15:47"),
        ("password=short passwd=12345678", "assign:22:30"),
        ("token=token=abcdefgh", "assign:6:20"),
        ("ſecret=abcdefgh toKen=abcdefgh token\t=abcdefgh".replace("K", "\u212a"), ""),
        (f"AKIA{'A' * 11} AKIA{'A' * 12}", "access:16:32"),
        (f"{'a' * 31} {'a' * 32}", "hex:32:64"),
        (f"{'word ' * 200_000}secret=abcdefgh", "assign:1000007:1000015"),
        *((text, "") for text in (None, "", prose(1))),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, (text, _) in enumerate(cases)],
    )
    assert tuples(queries.secret_spans(spark, data_dir)) == [
        (
            n,
            *map(spans.count, ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
            0,
        )
        for n, (_, spans) in enumerate(cases)
    ]


def test_detects_bare_keys_among_identifiers_with_low_false_discovery_rate():
    rng = random.Random(1)
    identifiers = [
        "".join(rng.sample(IDENTIFIER_WORDS, 4)) + str(rng.randrange(100))
        for _ in range(2000)
    ]
    secrets = [
        *keys("base64", 44, 50),
        *keys("upper hex", 40, 50),
        *(f"key_live_{k}" for k in keys("base62", 32, 50)),
    ]
    docs_df = make_text_df(
        enumerate(f"see {token} here" for token in secrets + identifiers)
    )
    spans_pdf = docs_df.select(
        "doc_id", calibrate_scanner(docs_df).spans("text").alias("spans")
    ).toPandas()
    flagged_ids = spans_pdf.doc_id[spans_pdf.spans.map(len) > 0]
    assert (flagged_ids < len(secrets)).sum() >= 0.95 * len(secrets)
    assert (flagged_ids >= len(secrets)).mean() <= 0.05


def make_key_length_identifiers(count: int) -> list[str]:
    """Return distinct non-secret identifiers with the same encoding and length bucket as a 40-character base62 key."""
    rng = random.Random(2)
    names = [
        name
        for name in map("".join, permutations(IDENTIFIER_WORDS, 6))
        if len(name) >= 31
    ]
    return [name + str(rng.randrange(100)) for name in rng.sample(names, count)]


@pytest.mark.parametrize(("n_keys", "n_identifiers"), [(100, 1), (10, 100_000)])
def test_redacts_rare_keys_despite_high_frequency_identifier(n_keys, n_identifiers):
    identifiers = make_key_length_identifiers(n_identifiers)
    tokens = keys("base62", 40, n_keys) + identifiers + identifiers[:1] * 10_000
    docs_df = make_text_df(
        enumerate(f"see {token} here" for token in tokens)
    ).repartition(8)
    redacted = tuples(
        calibrate_scanner(docs_df).redact(docs_df).where("text = 'see [SECRET] here'"),
        "doc_id",
    )
    true_positives = sum(doc_id < n_keys for (doc_id,) in redacted)
    assert true_positives >= 0.9 * n_keys
    assert len(redacted) - true_positives <= 0.05 * len(redacted)


def test_duplicate_tokens_do_not_change_cutoffs():
    tokens = keys("base62", 40, 20) + make_key_length_identifiers(20)
    baseline, with_duplicates = (
        calibrate_scanner(make_text_df(enumerate(tokens + tokens[-1:] * n)))
        for n in (0, 2000)
    )
    assert baseline.cutoffs == with_duplicates.cutoffs


def test_redaction_merges_overlapping_spans_and_preserves_other_rows():
    secret_text = f'é token = "{keys("hex", 40)[0]}" and {keys("base62", 48)[0]}.'
    docs_df = with_conflicting_columns(
        make_text_df(
            [
                (None, secret_text),
                (1, secret_text),
                (1, secret_text),
                (2, None),
                (3, ""),
                (4, prose(1)),
            ]
        ),
        "rank",
    )
    redacted_df = calibrate_scanner(docs_df).redact(docs_df)
    redacted_text = 'é token = "[SECRET]" and [SECRET].'
    assert redacted_df.columns == docs_df.columns
    expected = [
        (None, redacted_text),
        (1, redacted_text),
        (1, redacted_text),
        (2, None),
        (3, ""),
        (4, prose(1)),
    ]
    assert tuples(redacted_df, "doc_id", "text") == expected


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # Deliberately corrupted for this test.
    docs_df = spark.sql("SELECT string(X'ff' || binary(' token=abcdefgh')) AS text")
    assert tuples(
        docs_df.select(
            calibrate_scanner(docs_df).spans("text")[0]["start"].alias("start")
        )
    ) == [(8,)]


def test_secrets_are_found_and_redacted_in_every_chunk_of_a_large_batch(
    spark, tmp_path
):
    fillers = ["word " * (CHUNK_BYTES // 20 + n) for n in range(10)]
    rows = [
        {"doc_id": doc_id, "text": f"{filler}token=abcdefgh"}
        for doc_id, filler in enumerate(fillers)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    with settings({"spark.sql.execution.arrow.maxBytesPerBatch": 8 * CHUNK_BYTES}):
        detected = tuples(
            queries.secret_spans(spark, data_dir), "doc_id", "n_assign", "spans"
        )
        redacted = tuples(calibrate_scanner(docs_df).redact(docs_df), "doc_id", "text")
    assert detected == [
        (n, 1, f"assign:{len(filler) + 6}:{len(filler) + 14}")
        for n, filler in enumerate(fillers)
    ]
    assert redacted == [
        (doc_id, f"{filler}token=[SECRET]") for doc_id, filler in enumerate(fillers)
    ]
