"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def day_range_window(
    partition_col: str, date_col: str, start: int, end: int
) -> WindowSpec:
    """Build a range window from ``start`` to ``end`` calendar days relative to the current row.

    Missing dates are not filled in. Aggregate to one row per partition key and date first, so that
    the number of days bounds the size of each partition.
    """
    return (
        Window.partitionBy(partition_col)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, end)
    )
