"""Edge case tests for column expressions. The malformed payloads are synthetic."""

import math
from datetime import datetime, timezone

from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit

from articleflow.functions import dates, payloads, text, vectors
from articleflow.operators.polling import with_query_parameters
from tests.support import make_df, collect_sorted_tuples, vector


def assert_expression_results(
    spark, data_type: str, expression, cases: list[tuple]
) -> None:
    """Assert that the expression returns the expected value for each (input, expected) pair."""
    input_df = make_df(
        spark,
        f"place INT, value {data_type}",
        [(index, case[0]) for index, case in enumerate(cases)],
    )
    results = [
        result
        for _, result in collect_sorted_tuples(
            input_df.select("place", expression(col("value")).alias("result"))
        )
    ]
    assert results == [expected for _, expected in cases]


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_parse_json_object_requires_single_well_formed_object(spark):
    invalid_inputs = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"},{}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        "null",
        "7",
        " ",
        "",
        None,
    ]
    invalid_inputs += [
        '{"a": NaN}',
        '{"a": "x"}]}',
        '{"a": "x"}], "b": [1',
        '{"a": "x"}], "closed": true}',
    ]
    invalid_inputs += [
        '{"z": 1, "z": 2, "list": 3} y',
        '{"z": 1, "z": 2, "list": 3},{}',
        '"{}", {"z": 1, "z": 2}',
    ]
    valid_cases = [
        (
            ' {"A": 1, "a": "\\u00e9\\n", "list": ["y", null]} ',
            {"a": "é\n", "list": ["y", None]},
        ),
        ('{"list": {"a": "inner"}, "a": "x"}', {"a": "x", "list": None}),
        (
            '{"z": 1, "z": 2, "list": {"a": "inner"}, "a": "x"}',
            {"a": "x", "list": None},
        ),
        ('{"z": 1, "z": 2, "list": "[\\"y\\"]", "a": "x"}', {"a": "x", "list": None}),
        ("{}", {"a": None, "list": None}),
    ]
    cases = valid_cases + [(value, None) for value in invalid_inputs]
    assert_expression_results(
        spark,
        "STRING",
        lambda value: payloads.parse_json_object(
            value, "STRUCT<a: STRING, list: ARRAY<STRING>>"
        ),
        cases,
    )


def test_parse_instant_accepts_only_valid_iso_dates(spark):
    invalid_inputs = [
        "2025-02-30",
        " 2025-03-01",
        "2025-03-01\n",
        "2025-3-1",
        "2025-03-01 10:00:00",
        "2025-03-01Z",
        "",
    ]
    invalid_inputs += [
        "2025-03-01T24:00:00",
        "2025-03-01T10:00:60",
        "2025-03-01T10:00",
        "2025-03-01T10:00:00.1234567",
    ]
    valid_cases = [
        ("2024-02-29", utc(2024, 2, 29)),
        ("2025-03-01T10:00:00.5", utc(2025, 3, 1, 10, 0, 0, 500_000)),
        ("2025-03-01T10:00:00Z", utc(2025, 3, 1, 10)),
        ("2025-03-01T00:00:00+05:30", utc(2025, 2, 28, 18, 30)),
        ("1969-12-31T00:00:00-23:00", utc(1969, 12, 31, 23)),
    ]
    assert_expression_results(
        spark,
        "STRING",
        dates.parse_instant,
        valid_cases + [(value, None) for value in [*invalid_inputs, None]],
    )


def test_iso_text_formats_in_utc_with_optional_microseconds(spark):
    cases = [
        (utc(2025, 3, 1), "2025-03-01T00:00:00"),
        (utc(1969, 7, 1, 2, 3, 4, 500), "1969-07-01T02:03:04.000500"),
    ]
    assert_expression_results(spark, "TIMESTAMP", dates.iso_text, cases)


def test_words_extracts_lowercase_alphanumeric_tokens(spark):
    cases = [
        ("Été_2025, l'ÎLE 東京😀x²", ["été", "2025", "l", "île", "東京", "x²"]),
        ("?! ", []),
        (None, []),
    ]
    assert_expression_results(
        spark, "STRING", text.words, [*cases, ("İz ΟΔΟΣ", ["İz".lower(), "οδος"])]
    )


def test_sentences_split_on_newlines_and_punctuation_followed_by_whitespace(spark):
    cases = [
        (
            " Dr. No!\tPi is 3.14?\r\n\r\n \t\nEnd\xa0",
            ["Dr.", "No!", "Pi is 3.14?", "End\xa0"],
        ),
        (" ", []),
    ]
    assert_expression_results(spark, "STRING", text.sentences, cases)


def test_tokenizer_splits_only_leading_and_trailing_punctuation(spark):
    cases = [
        ("(3.5%), a(b)c\t...", ["(", "3.5%", ")", ",", "a(b)c", ".", ".", "."]),
        ("😀! 'x'", ["😀", "!", "'x'"]),
    ]
    assert_expression_results(spark, "STRING", text.tokens, cases)


def test_vector_validation_returns_first_failed_check(spark):
    cases = [
        (vector(-1), None),
        (None, "no_vector"),
        ([math.nan], "wrong_dims"),
        (vector(-0.0), "zero_vector"),
    ]
    cases += [
        ([value, *vector(1)[:-1]], "bad_value")
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    assert_expression_results(spark, "ARRAY<FLOAT>", vectors.vector_fault, cases)


def test_to_features_flattens_nested_arrays(spark):
    cases = [([[1.0, 2.0], [3.0]], [1.0, 2.0, 3.0])]
    assert_expression_results(
        spark,
        "ARRAY<ARRAY<FLOAT>>",
        lambda value: vector_to_array(vectors.to_features(value, nested=True)),
        cases,
    )


def test_with_query_parameters_appends_to_query_string_and_drops_fragment(spark):
    cases = [
        ("http://a.example/q", "?"),
        ("http://a.example/q?", "?"),
        ("http://a.example/q#top?x", "?"),
    ]
    cases += [
        ("http://a.example/q?sort=date", "?sort=date&"),
        ("http://a.example/q?sort=date&#top", "?sort=date&"),
    ]
    expected = [
        (url, f"http://a.example/q{query_prefix}n=1") for url, query_prefix in cases
    ]
    assert_expression_results(
        spark,
        "STRING",
        lambda url: with_query_parameters(url, lit("n=1")),
        [*expected, (None, None)],
    )
