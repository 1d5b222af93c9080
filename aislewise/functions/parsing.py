"""Parse numbers and dates from dirty text.

Invalid input returns null instead of raising an error, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
NUMBER_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?\d+)?"


def parse_int(text: Column) -> Column:
    """Parse a decimal string as a 32-bit integer, truncating toward zero (``-2.9`` becomes -2).

    Spreadsheet exports write integers like ``4.0``, which a plain ``try_cast`` turns into null.
    Exponents, thousands separators and out-of-range values return null.
    """
    integer_part = F.substring_index(text, ".", 1)
    implicit_zero = F.when(integer_part.rlike(_full_match_pattern("[+-]?")), 0)
    return F.when(
        text.rlike(_full_match_pattern(DECIMAL_PATTERN)),
        F.coalesce(integer_part.try_cast("int"), implicit_zero),
    )


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double. ``NaN`` and ``$5`` return null."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_full_match_pattern(NUMBER_PATTERN))
        & (F.abs(number) < float("inf")),
        number,
    )


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string as a date, ignoring any time of day.

    A missing month or day defaults to 1. Years are limited to 1-9999, so that a number such as
    ``45321`` is not mistaken for a year.
    """
    date = F.try_to_date(text)
    return F.when(
        date.between(F.to_date(F.lit("0001")), F.to_date(F.lit("9999-12-31"))), date
    )


def parse_wall_time(text: Column) -> Column:
    """Parse a string as ``timestamp_ntz``, falling back to midnight if the time is invalid."""
    date = parse_date(text)
    return F.when(
        date.isNotNull(),
        F.coalesce(text.try_cast("timestamp_ntz"), date.cast("timestamp_ntz")),
    )


def _full_match_pattern(pattern: str) -> str:
    return rf"^\s*{pattern}\s*\z"
