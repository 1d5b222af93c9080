"""Arithmetic and aggregate expressions that handle empty groups and very large counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals, since bigint overflows once both pass about 3 billion."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(
        F.when(condition, F.col(value) if isinstance(value, str) else value)
    )


def most_frequent_label(label: Column, count: Column) -> Column:
    """Return the ``(label, count)`` struct of the most frequent label from pre-aggregated counts.

    Ties go to the first label in code point order, and null labels are ignored. Unlike ``mode``,
    which holds every distinct value of a group in one task's memory, this keeps a single candidate.
    """
    return F.min_by(
        F.struct(label.alias("label"), count.alias("count")),
        F.when(label.isNotNull(), F.struct(-count, label)),
    )
