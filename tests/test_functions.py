"""Tests for column expressions. The malformed JSON inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from deskmill.functions import text, times
from deskmill.functions.json_values import is_object
from deskmill.functions.numbers import finite_number, whole_number
from deskmill.operators.json_fields import (
    HAS_OBJECT,
    STRICT_STRING,
    Field,
    with_json_fields,
)
from tests.support import settings, table


def evaluate(spark, column_fn, values, data_type="string"):
    df = table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def assert_maps(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


def test_integer_parsing_is_strict(spark):
    expected = {
        "7": 7,
        "+7": 7,
        "-007": -7,
        "2147483648": None,
        "7.0": None,
        " 7": None,
        "7\n": None,
        "": None,
    }
    assert_maps(spark, lambda x: whole_number(x, "int"), expected)


def test_float_parsing_accepts_only_finite_decimals(spark):
    expected = {
        "1.": 1.0,
        ".5": 0.5,
        "-1e2": -100.0,
        "1e400": None,
        "NaN": None,
        "1d": None,
        "0x1p3": None,
        ".": None,
    }
    assert_maps(spark, finite_number, expected)


def test_split_words_drops_only_trailing_empty_tokens(spark):
    assert_maps(
        spark,
        text.split_words,
        {"": [""], "  ": [], " a  b\t ": ["", "a", "", "b\t"], None: None},
    )


def test_standard_tokens(spark):
    expected = {
        "It's A.java, 3.5 a..b x_y Été.": [
            "it's",
            "a.java",
            "3.5",
            "a",
            "b",
            "x_y",
            "été",
        ],
        "公司的CEO是谁": ["公", "司", "的", "ceo", "是", "谁"],
    }
    assert_maps(spark, text.standard_tokens, expected)


def test_stop_words_leave_gaps_in_positions(spark):
    [terms] = evaluate(
        spark,
        lambda x: text.token_positions(text.standard_tokens(x)),
        ["The cat and the cat sat"],
    )
    assert [tuple(term) for term in terms] == [("cat", 2, [1, 4]), ("sat", 1, [5])]


def test_long_texts_and_tokens_are_not_truncated(spark):
    long_text = " ".join(f"w{i % 50_000}" for i in range(200_000))
    long_token = ".".join("a" * 100_000)
    term_frequencies = evaluate(
        spark,
        lambda x: text.token_positions(text.standard_tokens(x))["tf"],
        [long_text, long_token],
    )
    assert term_frequencies == [[4] * 50_000, [1]]


def test_ngrams_of_short_lists_are_empty(spark):
    token_lists = [[], ["a", "b"], ["a", "b", "c", "d"]]
    assert evaluate(
        spark, lambda x: text.ngrams(x, 3), token_lists, "array<string>"
    ) == [[], [], ["a b c", "b c d"]]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_functions_ignore_session_time_zone(spark, zone):
    new_york_dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 120999)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999999)

    def apply_time_functions(x):
        round_trip = times.from_instant(times.to_instant(x))
        return F.struct(
            times.epoch_millis(x),
            times.format_with_millis(x),
            round_trip,
            times.week_start(x),
        )

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(
            spark,
            apply_time_functions,
            [new_york_dst_gap_ts, pre_epoch_ts],
            "timestamp_ntz",
        ) == [
            (
                1710037800120,
                "2024-03-10 02:30:00.12",
                new_york_dst_gap_ts,
                date(2024, 3, 4),
            ),
            (-1, "1969-12-31 23:59:59.999", pre_epoch_ts, date(1969, 12, 29)),
        ]


def test_is_object_accepts_only_a_single_valid_json_object(spark):
    valid = ["{}", ' {"a":[1,{"b":null}]}\n', '{"a":1,"a":2}']
    # Synthetic inputs that are intentionally malformed or are not JSON objects.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{} x",
        "{},{}",
        '{}],"seal":1}',
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    assert evaluate(spark, is_object, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_json_fields_are_cast_independently(spark):
    fields = {
        "id": Field("user.id", "bigint"),
        "has_user": Field("user", HAS_OBJECT),
        "note": Field("note", STRICT_STRING),
    }
    bodies = [
        '{"user":{"id":"7"},"note":"x"}',
        '{"user":{"id":7.5},"note":3}',
        '{"user":"me","note":""}',
        '{"note":"x"',
    ]
    parsed_df = with_json_fields(
        table(spark, [(body,) for body in bodies], "body string"), "body", fields
    ).drop("body")
    assert parsed_df.collect() == [
        (True, 7, True, "x"),
        (True, None, True, None),
        (True, None, False, ""),
        (False, None, False, None),
    ]


def test_lenient_json_parsing(spark):
    bodies = ["{/* c */ a: 'x\ty'} // done", '{"a":"x"} more', "{a:x}"]
    df = table(spark, [(body,) for body in bodies], "body string")
    parsed_df = with_json_fields(df, "body", {"a": Field("a")}, lenient=True).drop(
        "body"
    )
    assert parsed_df.collect() == [(True, "x\ty"), (False, None), (False, None)]
