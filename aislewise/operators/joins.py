"""Joins that handle key skew on the large side.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case when one side is an aggregate, and it never splits a window partition. These
operators detect the hot keys themselves and salt only those keys.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from aislewise.functions.arithmetic import sum_or_zero
from aislewise.session import get_broadcast_threshold, get_shuffle_partitions
from aislewise.workspace import materialize

SALT = "_salt"

# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 20
# Size each salt bucket at a quarter of an average task's rows so that buckets distribute evenly.
_PIECES_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys, identified by hash, and the number of salt buckets for each."""

    key: Sequence[str]
    pieces: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, key_cols: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample. Only a few keys per shuffle partition can be hot."""
        buckets = _PIECES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        sample_df = df.select(F.xxhash64(*key_cols).alias("hash")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        top_df = (
            sample_df.rollup("hash")
            .count()
            .orderBy(F.desc("count"), "hash")
            .limit(buckets + 1)
        )
        counts = dict(top_df.collect())
        total = counts.pop(None, 0)
        buckets_by_hash = {
            key_hash: math.ceil(buckets * count / total)
            for key_hash, count in counts.items()
            if count >= _MIN_SAMPLED_ROWS and buckets * count > total
        }
        return cls(key_cols, buckets_by_hash)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The hash includes the input partition ID to distribute duplicate rows. It does not depend
        on row order, so a task retried after executor loss assigns the same salts.
        """
        row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
        return df.withColumn(SALT, F.pmod(row_hash, self._piece_count()).cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        if not self.pieces:
            return F.lit(1)
        key_hash = F.xxhash64(*self.key)
        counts = F.map_from_arrays(
            F.lit(list(self.pieces)), F.lit(list(self.pieces.values()))
        )
        return F.when(key_hash.isin(*self.pieces), counts[key_hash]).otherwise(1)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = get_broadcast_threshold(df.sparkSession)
    row_bytes = _estimate_size_bytes(F.struct(*df.columns), df.schema)
    return threshold >= 0 and df.select(sum_or_zero(row_bytes)).first()[0] <= threshold


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Shuffle-join ``df`` with a ``lookup_df`` that has few rows per key, salting hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    hot_keys = HotKeys.find(df, on)
    if hot_keys.pieces:
        df = hot_keys.scatter(df)
        lookup_df = hot_keys.replicate(lookup_df)
        on = [*on, SALT]
    # Without the hint, Spark could still broadcast based on a size estimate from compressed files.
    return df.join(lookup_df.hint("merge"), list(on), how).drop(SALT)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per key. Usually small, but may grow with data."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and check whether it is small enough to broadcast."""
        materialized_df = materialize(df)
        return cls(materialized_df, fits_broadcast(materialized_df))

    def narrowed(self, condition: Column, *columns: Column | str) -> "Lookup":
        """Filter and project the lookup table, reusing the existing size check."""
        return Lookup(self.table.filter(condition).select(*columns), self.is_small)

    def join_to(self, df: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join to ``df`` with a broadcast join if the table is small, or a salted join if not."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(on), how)
        return salted_join(df, self.table, on, how)

    def join_to_unique(
        self, df: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join to a DataFrame with unique join keys, skipping the hot key detection job."""
        return df.join(
            self.table.hint("broadcast" if self.is_small else "merge"), list(on), how
        )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    on: Sequence[str],
    date_col: str,
    history_date_col: str,
) -> DataFrame:
    """Join each row to the latest ``history_df`` entry for its key dated strictly before it.

    ``history_df`` must have at most one entry per key and date. Rows with no earlier entry, a null
    key or a null date get nulls. Both sides are shuffled once into a single timeline per key, so a
    row never matches more than one entry. Hot keys are salted and their history is replicated.
    """
    hot_keys = HotKeys.find(df, on)
    entry = F.struct(*(name for name in history_df.columns if name not in on))
    entries_df = history_df.dropna(subset=[*on, history_date_col]).select(
        *on, F.col(history_date_col).alias(date_col), entry.alias("_entry")
    )
    timeline_df = hot_keys.scatter(df).unionByName(
        hot_keys.replicate(entries_df), allowMissingColumns=True
    )
    is_history_entry = F.col("_entry").isNotNull()
    cumulative_window = (
        Window.partitionBy(*on, SALT)
        .orderBy(date_col, is_history_entry)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn(
            "_known", F.last("_entry", ignorenulls=True).over(cumulative_window)
        )
        .filter(~is_history_entry)
        .select(*df.columns, "_known.*")
    )


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's in-memory size in bytes: one 8-byte word plus any variable-length data."""
    size = F.lit(8).cast("bigint")
    if isinstance(dtype, (StringType, BinaryType)):
        return F.coalesce(size + F.octet_length(value), size)
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            size,
        )
    if isinstance(dtype, ArrayType):
        array_size = F.aggregate(
            value, size, lambda acc, x: acc + _estimate_size_bytes(x, dtype.elementType)
        )
        return F.coalesce(array_size, size)
    return size
