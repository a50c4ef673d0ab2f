"""Test column expressions on synthetic malformed and edge-case values."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.dates import (
    parse_date_prefix,
    month_start,
    quarter_end,
    utc_date,
)
from cohortkit.functions.flags import flag, level_map
from cohortkit.functions.text import try_parse_int, code_in, text_key
from tests.support.releases import day


@pytest.fixture
def check(shuffling_spark):
    """Return a helper asserting that an expression on ``x`` maps each input to its expected output."""

    def assert_expression(expression, data_type, expected):
        df = shuffling_spark.createDataFrame(
            [(value,) for value in expected], f"x {data_type}"
        )
        assert [row[0] for row in df.select(expression).collect()] == list(
            expected.values()
        )

    return assert_expression


def test_text_key_only_lowercases_and_trims_trailing_spaces(check):
    check(
        text_key("x"),
        "string",
        {" CAFÉ  ": " café", "A\t": "a\t", "A\n ": "a\n", None: None},
    )


def test_code_in_matches_exactly_ignoring_case_and_trailing_spaces(check):
    cases = {"m820 ": True, " M820": False, "M8200": False, None: None}
    check(code_in("x", ["M820"]), "string", cases)


def test_try_parse_int_accepts_only_one_to_nine_ascii_digits(check):
    malformed = dict.fromkeys(
        ["1234567890", "+1", "-1", "1.0", "1\n", "1 2", "٣", "", None]
    )
    check(
        try_parse_int("x"),
        "string",
        {" 012 ": 12, "999999999": 999_999_999, **malformed},
    )


def test_parse_date_prefix_ignores_case_and_maps_years_to_2000s(check):
    valid = {"05mar18:00:00": day("2018-03-05"), "31DEC99": day("2099-12-31")}
    malformed = dict.fromkeys(
        ["29FEB19", "00JAN00", "5MAR18", "05XYZ18", "pending", "", None]
    )
    check(parse_date_prefix("x"), "string", {**valid, **malformed})


def test_month_start_returns_null_for_invalid_year_or_month(check):
    start_col = month_start(F.col("x")[0], F.col("x")[1])
    invalid = dict.fromkeys([(2020, 0), (2020, 13), (0, 1), (10000, 1), (None, 1)])
    check(start_col, "array<int>", {(9999, 12): day("9999-12-01"), **invalid})


def test_quarter_end_returns_last_day_of_quarter(check):
    cases = {day("2020-02-15"): day("2020-03-31"), day("9999-12-31"): day("9999-12-31")}
    check(quarter_end("x"), "date", cases)


def test_utc_date_ignores_session_time_zone(check):
    cases = {
        datetime(2020, 1, 1, 23, 59, tzinfo=UTC): day("2020-01-01"),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC): day("1969-12-31"),
    }
    check(utc_date("x"), "timestamp", cases)


def test_null_conditions_flag_as_zero_and_unmapped_codes_return_null(check):
    check(flag(F.col("x") > 0), "int", {1: 1, 0: 0, None: 0})
    check(
        level_map({0: [1], 2: [3, 4]})[F.col("x")],
        "int",
        {1: 0, 4: 2, 2: None, None: None},
    )
