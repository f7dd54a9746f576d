"""Compare column expressions with Python's built-in parsers. All malformed input is synthetic."""

import random
from datetime import date
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from apexwatch.functions import addresses, names, parsing, times
from tests.support import at, make_df, may


def evaluate(expression, values, data_type="STRING") -> list:
    df = make_df(f"value {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow()[0].to_pylist()


def assert_expression_results(expression, cases: dict, data_type="STRING") -> None:
    assert (
        dict(zip(cases, evaluate(expression, cases, data_type), strict=True)) == cases
    )


def test_strips_all_trailing_dots_and_preserves_other_dots():
    texts = [
        "".join(chars) for length in range(5) for chars in product(".aü", repeat=length)
    ]
    assert_expression_results(
        names.strip_trailing_dots("value"),
        {None: None} | {text: text.rstrip(".") for text in texts},
    )


def test_operator_domain_ignores_public_suffixes():
    cases = {
        "ns1.host.co.qm": "co.qm",
        "host.xa": "host.xa",
        ".host.xa": "host.xa",
        "localhost": "localhost",
        "": "",
    }
    assert_expression_results(names.operator_domain("value"), cases)


def test_strips_only_leading_and_trailing_digits():
    cases = {
        "24shop7": "shop",
        "a1b": "a1b",
        "2024": "2024",
        "٢٠shop": "shop",
        "shop1\n": "shop1\n",
        "": "",
    }
    long_inner_run = "a" + "7" * 300_000 + "b"
    assert_expression_results(
        names.strip_outer_digits("value"),
        cases | {long_inner_run: long_inner_run, "a\U0001d7d8\U0001d7d9": "a"},
    )


def test_parse_unsigned_accepts_only_ascii_digits_within_limit():
    invalid_cases = dict.fromkeys(
        ["256", "-1", "+1", " 1", "1\n", "1.0", "٢", "", "9" * 30, None]
    )
    assert_expression_results(
        parsing.parse_unsigned(F.col("value"), 255),
        {"0": 0, "0" * 30 + "7": 7, "255": 255} | invalid_cases,
    )


def test_date_and_timestamp_parsers_require_valid_values_in_exact_format():
    value = F.col("value")
    assert_expression_results(
        parsing.parse_iso_date(value),
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-29": None},
    )
    assert_expression_results(
        parsing.parse_compact_date(value),
        {"20240229": date(2024, 2, 29), "00000000": None, "202402290": None},
    )
    invalid_cases = dict.fromkeys(
        [
            "2026-05-29T24:00:00Z",
            "2026-05-29T13:05:60Z",
            "2026-05-29T13:05:00",
            "2026-05-29",
        ]
    )
    assert_expression_results(
        parsing.parse_utc_timestamp(value),
        {"2026-05-29T13:05:00Z": at(29, 13, 5)} | invalid_cases,
    )


def test_parse_strict_json_requires_single_complete_object():
    invalid_cases = dict.fromkeys(
        [
            '{"a": "x"',
            '{"a": "x"} y',
            '{"a": "x"}{"a": "y"}',
            "{'a': 'x'}",
            "7",
            "",
            None,
        ]
    )
    invalid_cases |= dict.fromkeys(
        [
            '{"a": "x"}] junk }',
            '{"a": "x"}]}',
            '{"a": "x"},{"end_mark": "1"}]}',
            "null",
            "{},{}",
        ]
    )
    cases = {
        ' {"a": "x", "b": {}} ': [{"a": "x"}],
        '[{"a": "x"}]': None,
    } | invalid_cases
    assert_expression_results(parsing.parse_strict_json("value", "a STRING"), cases)


def test_decode_line_replaces_invalid_utf8_like_python():
    rng = random.Random(1)
    alphabet = b"a. \t\r\x80\x90\xa0\xbf\xc0\xc2\xe0\xe2\xe3\xed\xf0\xf4\xf5\xff"
    lines = [bytes(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(5000)]
    expected = {line: line.decode(errors="replace").strip() for line in lines}
    assert_expression_results(parsing.decode_line(F.col("value")), expected, "BINARY")


def test_sql_literals_round_trip_special_characters():
    texts = ["it's", "back\\slash", "${spark.master}", '"', "a\nb", "100%", "", "$"]
    assert evaluate(F.expr(f"array({parsing.to_sql_literals(texts)})"), [""]) == [texts]


def test_ipv4_addresses_convert_to_and_from_integers():
    numbers = [0, 2**31, 2**32 - 1, *random.Random(2).sample(range(2**32), 200)]
    assert_expression_results(
        addresses.ip4_to_number("value"),
        {str(IPv4Address(number)): number for number in numbers},
    )
    assert_expression_results(
        addresses.number_to_ip4("value"),
        {number: str(IPv4Address(number)) for number in numbers},
        "BIGINT",
    )


def test_malformed_ipv4_addresses_convert_to_null():
    malformed = [
        "10.0.0",
        "10.0.0.0.1",
        "10.0.0.256",
        "10.0.0.01",
        " 10.0.0.1",
        "10.0.0.1\n",
        "::1",
        "",
        None,
    ]
    assert_expression_results(
        addresses.ip4_to_number("value"), dict.fromkeys(malformed)
    )


def test_day_and_hour_truncation_uses_utc():
    assert_expression_results(
        times.utc_day("value"),
        {at(28, 23, 59, 59): may(28), at(29, 0): may(29)},
        "TIMESTAMP",
    )
    assert_expression_results(
        times.utc_hour("value"), {at(28, 23, 59, 59): at(28, 23)}, "TIMESTAMP"
    )
