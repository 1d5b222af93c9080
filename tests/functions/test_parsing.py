from datetime import date, datetime

import pytest

from aislewise.functions.parsing import (
    parse_date,
    parse_int,
    parse_number,
    parse_wall_time,
)
from tests.support.tables import evaluate_column_function

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


def assert_parse_results(spark, parse_fn, valid_cases, invalid_inputs):
    expected = valid_cases | dict.fromkeys([None, "", " ", *invalid_inputs])
    assert (
        dict(zip(expected, evaluate_column_function(spark, parse_fn, list(expected))))
        == expected
    )


def test_parse_int_truncates_toward_zero(spark):
    valid_cases = {
        "7": 7,
        "7.0": 7,
        "7.9": 7,
        "7.": 7,
        "+007": 7,
        " 7\t": 7,
        "-2.9": -2,
        ".5": 0,
        "-.5": 0,
        "5.99999999999999999999": 5,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "x",
        "NaN",
        "1e2",
        "1,200",
        "3-5",
        ".",
        "-",
        "1.2.3",
        "7 .0",
        "2147483648",
        "٣",
    ]
    assert_parse_results(spark, parse_int, valid_cases, invalid_inputs)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"4": 4.0, " 3.5 ": 3.5, "-1.0022e+03": -1002.2, ".5": 0.5, "4.": 4.0}
    invalid_inputs = [
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "$5",
        "1,5",
        "4/5",
        "4d",
        "0x1p3",
        "e5",
    ]
    assert_parse_results(spark, parse_number, valid_cases, invalid_inputs)


def test_parse_date_ignores_time_and_defaults_missing_parts(spark):
    same_day_inputs = [
        "2024-03-06 23:35:25.889440",
        "2024-03-06T01:02",
        " 2024-3-6 ",
        "2024-03-06 noon",
    ]
    valid_cases = dict.fromkeys(same_day_inputs, date(2024, 3, 6)) | {
        "2024": date(2024, 1, 1),
        "2024-3": date(2024, 3, 1),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid_inputs = [
        "tbd",
        "today",
        "06/03/2024",
        "2023-02-29",
        "0000-01-01",
        "45321",
        "2024-03-06x",
    ]
    assert_parse_results(spark, parse_date, valid_cases, invalid_inputs)


def test_parse_wall_time_defaults_invalid_time_to_midnight(spark):
    valid_cases = {
        "2024-03-06T23:35:25.5": datetime(2024, 3, 6, 23, 35, 25, 500_000),
        "2024-03-06 25:00:00": datetime(2024, 3, 6),
        "2024-3": datetime(2024, 3, 1),
    }
    assert_parse_results(
        spark, parse_wall_time, valid_cases, ["10:30:00", "2024-02-30 10:30:00"]
    )
