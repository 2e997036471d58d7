"""Example-based tests for the column expressions, and property-based tests against a Python reference."""

import json
import sys
from dataclasses import fields, replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions import strict_json, text, times
from postpulse.functions.expressions import to_sql_literals
from postpulse.functions.numbers import rounded_ratio
from tests.support import rules
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.rows import table

few_large_examples = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)
NO_CLEANING = text.CleaningOptions(*[False] * len(fields(text.CleaningOptions)))


def evaluate_expression(spark, expression, values, sql_type="STRING"):
    input_df = table(
        spark, f"seq BIGINT, value {sql_type}", [{"value": value} for value in values]
    )
    results = collect_dicts(
        input_df.select("seq", expression(F.col("value")).alias("result"))
    )
    return [row["result"] for row in rules.sort_rows(results, "seq")]


def clean_texts(spark, texts, options=text.DEFAULT_CLEANING):
    input_df = table(
        spark, "seq BIGINT, value STRING", [{"value": value} for value in texts]
    )
    return [
        value
        for _, value in collect_sorted_tuples(
            text.clean_text_column(input_df, "value", options)
        )
    ]


def test_default_cleaning(spark):
    cases = {
        None: None,
        "": "",
        "  Hello\t\nWORLD ": "hello world",
        "see [doc](https://a.example/x) now": "see [doc]( now",
        "HTTP://A.EXAMPLE ok": "ok",
        "awww.so cute": "a cute",
        "https://a.example": "",
        "http:// x": "http:// x",
        "http://a.example\xa0next": "next",
        "a\xa0b\x1fc": "a b c",
        "mail bob@example.com": "mail bob.com",
        "@josé hi": "é hi",
        "#Café ok # x": "#café ok # x",
        "u/bob r/news 🥹": "u/bob r/news 🥹",
    }
    assert clean_texts(spark, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("step", "expected"),
    [
        ("lowercase", " a  www.x @b #é "),
        ("remove_urls", " A   @b #É "),
        ("remove_mentions", " A  www.x  #É "),
        ("remove_hashtags", " A  www.x @b  "),
        ("normalize_whitespace", "A www.x @b #É"),
    ],
)
def test_each_cleaning_step_in_isolation(spark, step, expected):
    options = replace(NO_CLEANING, **{step: True})
    assert clean_texts(spark, [" A  www.x @b #É "], options) == [expected]


def test_whitespace_definition_matches_python(spark):
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    input_text = "x".join(chr(code) for code in range(0xD800))
    options = replace(NO_CLEANING, normalize_whitespace=True)
    assert clean_texts(spark, [input_text], options) == [" ".join(input_text.split())]


TEXT_FRAGMENTS = st.sampled_from(
    [
        *"aZ_9.é#@/:ΣİßЖ日😀",
        *text.WHITE_SPACE[::4],
        " ",
        "www.",
        "http://",
        "https://",
        "WWW.",
    ]
)


@few_large_examples
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=60, max_size=60
    )
)
def test_cleaning_and_hashing_match_python(spark, titles):
    assert clean_texts(spark, titles) == [
        rules.cleaned({"title": title, "selftext": ""}) for title in titles
    ]
    expected_hashes = [
        rules.get_dedup_keys({"id": None, "text": title}).get("hash")
        for title in titles
    ]
    assert evaluate_expression(spark, text.content_hash, titles) == expected_hashes


@few_large_examples
@given(st.lists(st.floats() | st.floats(-7e10, 3e11), min_size=100, max_size=100))
def test_epoch_seconds_to_iso8601_matches_python(spark, seconds):
    formatted = evaluate_expression(
        spark,
        lambda value: times.format_iso8601(times.from_epoch_seconds(value)),
        seconds,
        "DOUBLE",
    )
    assert formatted == [rules.format_iso_timestamp(value) for value in seconds]


@pytest.mark.parametrize(
    ("denominator", "places"), [(60, 1), (1_000, 2), (1 << 20, 2), (7, 2)]
)
def test_ratios_are_rounded_exactly(spark, denominator, places):
    numerators = [*range(-40, 400), 2_675, 1 << 17, 3 << 17, 2**45 + 3]
    rounded = evaluate_expression(
        spark,
        lambda value: rounded_ratio(value, denominator, places),
        numerators,
        "BIGINT",
    )
    assert rounded == [
        rules.divide_round_half_even(value, denominator, places) for value in numerators
    ]


def test_parse_object_rejects_truncated_json_and_trailing_content(spark):
    # Synthetic JSON line, deliberately corrupted below.
    valid_json = json.dumps({"id": "a}", "meta": {"tags": [1, {}]}, "text": 'say "]"'})
    truncated_lines = [valid_json[:length] for length in range(len(valid_json))]
    suffixed_lines = [
        valid_json + suffix
        for suffix in ("x", ",", "]", "}", ",1]", valid_json, ",0] ", "\f")
    ]
    valid_lines = [valid_json, f" \t{valid_json}\r\n"]
    lines_df = table(
        spark,
        "line STRING",
        [{"line": line} for line in truncated_lines + suffixed_lines + valid_lines],
    )
    parsed_df = lines_df.withColumn(
        "document", strict_json.parse_object(F.col("line"))
    ).filter("document IS NOT NULL")
    assert {line for (line,) in parsed_df.select("line").collect()} == set(valid_lines)


def test_sql_literals_round_trip_special_characters(spark):
    special_strings = ["it's", "back\\slash", "${env:HOME}", "", "❤\n"]
    assert (
        spark.sql(f"SELECT array({to_sql_literals(special_strings)})").first()[0]
        == special_strings
    )
