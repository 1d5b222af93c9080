"""Encode answers as ordinal scores and flag metrics against thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordinal_score(answer: Column, levels: Sequence[str]) -> Column:
    """Return the answer's 0-based index in ``levels``, or null if there is no exact match."""
    return F.coalesce(
        *(F.when(answer == level, score) for score, level in enumerate(levels))
    )


def threshold_flag(
    value: Column, threshold: Column | int, label: str, default: str
) -> Column:
    """Return ``label`` where the value is strictly above the threshold, else ``default``."""
    return F.when(value > threshold, label).otherwise(default)


def shortfall_flag(
    value: Column, threshold: Column | int, label: str, default: str
) -> Column:
    """Return ``label`` where the value is strictly below the threshold, else ``default``."""
    return F.when(value < threshold, label).otherwise(default)
