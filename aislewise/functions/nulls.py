"""Null-check expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(or_, map(F.isnull, columns))
