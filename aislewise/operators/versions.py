"""Deduplicate rows to one version per key.

Uses an aggregate rather than a window: partial aggregation reduces each task's rows to one per key,
so even a key with a billion versions shuffles only one row per task. This also works on a stream,
where the state is one row per key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` ascending with nulls first."""
    return _select_per_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` ascending with nulls first."""
    return _select_per_key(df, key_cols, order_by, F.max_by)


def _select_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduped_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen")
    )
    return deduped_df.select(*key_cols, "_chosen.*").select(*df.columns)
