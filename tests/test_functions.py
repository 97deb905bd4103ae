"""Edge-case tests for column expressions."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import permutations

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, size

from tallyhall.functions import calendar, scoring, sums, text
from tests.support import create_df


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to the values and return a dict mapping each value to its result."""
    df = create_df(spark, enumerate(values), f"position int, value {data_type}")
    results = dict(df.select("position", column_fn(col("value"))).collect())
    return {value: results[position] for position, value in enumerate(values)}


def test_text_functions_handle_whitespace_consistently(spark):
    python_only_whitespace = set("\x1c\x1d\x1e\x1f")
    characters = [chr(code_point) for code_point in range(0x3100)]
    whitespace = {
        character for character in characters if character.isspace()
    } - python_only_whitespace
    assert set(text.WHITE_SPACE) == whitespace

    def build_whitespace_checks(character):
        line = concat(character, lit("EOF"), character, lit("x"))
        return array(
            size(text.tokens(line)) == 2,
            size(text.split_fields(line, 5)) == 2,
            text.first_token(line) == "EOF",
            text.starts_with_end_marker(line),
            text.strip(character) == "",
        )

    assert evaluate(spark, build_whitespace_checks, characters) == {
        character: [character in whitespace] * 5 for character in characters
    }


def test_split_fields_preserves_inner_whitespace_in_last_field(spark):
    expected = {" a  b\tc  d \r": ["a", "b", "c  d"], "a": ["a"], " \r": [], "": []}
    assert (
        evaluate(spark, lambda line: text.split_fields(line, 3), expected) == expected
    )


def test_clip_ends_counts_code_points(spark):
    expected = {'"so nice "': "so nice ", "🙂é🙂": "é", "ab": "", "x": ""}
    assert evaluate(spark, text.clip_ends, expected) == expected


def test_bare_end_marker_must_be_only_token(spark):
    expected = {" EOF\r": True, "EOF now": False, "eof": False, "EOFError": False}
    assert evaluate(spark, text.is_bare_end_marker, expected) == expected


def test_integer_parsing(spark):
    expected = {
        "-8": -8,
        "+250": 250,
        "0" * 30 + "80": 80,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [str(2**63), "2.0", "1_0", "1e3", "+", "٣", "7\x00", "7\n", None]
    )
    assert evaluate(spark, text.integer, expected) == expected


def test_number_parsing(spark):
    expected = {
        "12": 12.0,
        "-3.5": -3.5,
        ".5": 0.5,
        "7.": 7.0,
        "+1E3": 1000.0,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(
        [
            "nan",
            "inf",
            "Infinity",
            "5d",
            "1_000",
            "0x1p3",
            "1e999",
            ".",
            "e3",
            "1e",
            None,
        ]
    )
    assert evaluate(spark, text.number, expected) == expected


def test_only_valid_utf8_is_decoded(spark):
    # The invalid payloads are synthetic: a surrogate, an overlong encoding, and a truncated sequence.
    expected = {
        "é🙂".encode(): None,
        b"": None,
        "\N{REPLACEMENT CHARACTER}".encode(): None,
        None: "null_payload",
    }
    expected |= dict.fromkeys([b"\xed\xa0\x80", b"\xc0\x80", b"ok\xe2\x82"], "bad_utf8")
    assert evaluate(spark, text.payload_fault, expected, "binary") == expected


def test_json_strings_are_ascii_and_round_trip(spark):
    for original, encoded in evaluate(
        spark, text.json_string, ['é "q" \\ 🙂\x00\n', ""]
    ).items():
        assert encoded.isascii()
        assert json.loads(encoded) == original


def test_days_and_weeks_use_utc_regardless_of_session_time_zone(scattered):
    expected = {
        datetime(2024, 3, 10, 23, 59, 59, 999999, UTC): [
            date(2024, 3, 10),
            date(2024, 3, 4),
        ],
        datetime(2024, 3, 11, tzinfo=UTC): [date(2024, 3, 11), date(2024, 3, 11)],
        datetime(1969, 12, 28, 23, 59, 59, 500000, UTC): [
            date(1969, 12, 28),
            date(1969, 12, 22),
        ],
    }

    def get_date_and_week_start(timestamp):
        return array(calendar.utc_date(timestamp), calendar.utc_monday(timestamp))

    assert (
        evaluate(scattered, get_date_and_week_start, expected, "timestamp") == expected
    )


def test_contest_points(spark):
    expected = {
        ("TLE", "Medium", 3000, 10): 73,
        ("Passed", "Easy", 10000, 60): 100,
        ("Passed", "Medium", 0, 8): 200,
        ("Passed", "Easy", -5, -8): 300,
        ("Passed", "Hard", 240, 62): 8149,
        ("Failed", "Hard", 1, 0): 0,
        ("Passed", "hard", 1, 0): 0,
        ("Passed", "Hard", 1, -(2**63)): None,
    }
    df = create_df(
        spark,
        expected,
        "status string, difficulty string, runtime bigint, time_taken bigint",
    )
    scored_rows = df.select(
        "*", scoring.contest_points(*map(col, df.columns))
    ).collect()
    assert {tuple(row[:4]): row[4] for row in scored_rows} == expected


def test_rating_at_integer_boundary_is_independent_of_summation_order(spark):
    submissions = [("Passed", "Easy"), ("Failed", "Medium"), ("Failed", "Easy")]
    rows = [
        (index, *submission)
        for index, permutation in enumerate(permutations(submissions))
        for submission in permutation
    ]
    rating_change = scoring.rating_change(col("status"), col("difficulty"), lit(100.0))
    df = create_df(spark, rows, "number int, status string, difficulty string")
    ratings_df = df.groupBy("number").agg(
        scoring.rating(F.sum(sums.fixed_point(rating_change)))
    )
    assert [rating for _, rating in ratings_df.collect()] == [1500] * 6


def test_ratings_are_rounded_to_six_decimals_then_truncated_toward_zero(spark):
    expected = {
        -1201.5: -1,
        -1200.5: 0,
        0.999999: 1200,
        0.9999996: 1201,
        -1201.9999996: -2,
    }
    assert (
        evaluate(
            spark,
            lambda total: scoring.rating(sums.fixed_point(total)),
            expected,
            "double",
        )
        == expected
    )


def test_fixed_point_is_exact_for_large_values_and_null_beyond_64_bits(spark):
    expected = {
        2.0**62 + 1024: Decimal(2**62 + 1024),
        -0.375: Decimal("-0.375"),
        1e19: None,
        float("inf"): None,
    }
    assert evaluate(spark, sums.fixed_point, expected, "double") == expected


def test_integer_sum_tolerates_intermediate_overflow_and_is_null_on_final_overflow(
    spark,
):
    max_long = 2**63 - 1
    rows = [
        ("returns", max_long),
        ("returns", max_long),
        ("returns", -max_long),
        ("outgrows", max_long),
        ("outgrows", 1),
    ]
    totals_df = (
        create_df(spark, rows, "key string, value bigint")
        .coalesce(1)
        .groupBy("key")
        .agg(sums.integer_sum("value"))
    )
    assert dict(totals_df.collect()) == {"returns": max_long, "outgrows": None}
