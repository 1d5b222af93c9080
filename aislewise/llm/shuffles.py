"""Checkpoint intermediate results and join them back on potentially skewed keys."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.columns import unique_column_name
from aislewise.operators.joins import fits_broadcast
from aislewise.session import get_shuffle_partitions
from aislewise.workspace import materialize

_SALT_BUCKETS_PER_TASK = 4
_MIN_ROWS_PER_SALT_BUCKET = 100


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    A multi-step job then needs disk space only for its largest step, not for all steps combined.
    """
    projected = df.select("*")
    checkpointed = materialize(projected)
    projected._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed


def join_group_table(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner", size: str = "n_rows"
) -> DataFrame:
    """Join ``df`` to a materialized table with one row per key, including that key's row count.

    The table grows with the corpus, so it is never broadcast. Its counts identify hot keys, whose
    rows are salted by input partition ID so that the salt is deterministic across task retries.
    """
    salt_col = unique_column_name(df, "salt")
    n_buckets = _salt_buckets_per_key(groups, key, size)
    salted = df.withColumn(salt_col, F.spark_partition_id() % n_buckets)
    replicated = groups.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated.hint("merge"), [key, salt_col], how).drop(salt_col)


def join_group_table_adaptive(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner", size: str = "n_rows"
) -> DataFrame:
    """Use a broadcast join if ``groups`` is small enough, otherwise ``join_group_table``."""
    if fits_broadcast(groups):
        return df.join(F.broadcast(groups), key, how)
    return join_group_table(df, groups, key, how, size)


def enrich_rows(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to ``df`` from a materialized ``lookup`` table with ``key`` and ``n_rows``.

    ``build_columns`` receives the matching lookup row as a struct, or null if there is no match.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "found")
    packed = lookup.select(F.col("key").alias(key_col), F.struct("*").alias(match_col))
    keyed = df.withColumn(key_col, key)
    joined = join_group_table(keyed, packed, key_col, "left", f"{match_col}.n_rows")
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )


def _salt_buckets_per_key(groups: DataFrame, key: str, size: str) -> Column:
    """Return each key's salt bucket count. Only a few keys per shuffle partition can be hot."""
    target_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
        groups.sparkSession
    )
    key_hash = F.xxhash64(key)
    counts = groups.select(key_hash, F.col(size).alias("count"))
    large_groups = counts.filter(F.col("count") > _MIN_ROWS_PER_SALT_BUCKET)
    hot_key_counts = dict(
        large_groups.orderBy(F.desc("count")).limit(target_buckets).collect()
    )
    if not hot_key_counts:
        return F.lit(1)
    rows_per_bucket = max(
        sum(hot_key_counts.values()) / target_buckets, _MIN_ROWS_PER_SALT_BUCKET
    )
    bucket_counts = [
        math.ceil(count / rows_per_bucket) for count in hot_key_counts.values()
    ]
    buckets_by_hash = F.map_from_arrays(
        F.lit(list(hot_key_counts)), F.lit(bucket_counts)
    )
    return F.when(key_hash.isin(*hot_key_counts), buckets_by_hash[key_hash]).otherwise(
        1
    )
