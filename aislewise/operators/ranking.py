"""Ranks, top-N rows and exact percentiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.ordered import Order, with_running_totals


def with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Add a 1-based bigint rank within each group. ``order_by`` must not produce ties."""
    return with_running_totals(df, group_by, order_by, {rank_col: F.lit(1)})


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based int rank in ``rank_col``.

    For small ``n``, Spark applies the group limit in each task before the shuffle, so no single
    task receives a whole large group. For larger ``n``, rows are ranked in range partitions.
    """
    group_limit_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(group_limit_threshold):
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        ranked_df = df.withColumn(rank_col, F.row_number().over(window))
    else:
        ranked_df = with_rank(df, group_by, order_by, rank_col)
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with its value ``count`` and a column for each named percentile.

    Uses the nearest-rank method: the p-th percentile of n values is the smallest value greater than
    or equal to at least ``p * n / 100`` of them, ignoring nulls and without interpolation. It is
    computed from a cumulative histogram, whereas Spark's exact ``percentile`` holds all of a
    group's values in memory.
    """
    histogram_df = (
        df.filter(F.col(column).isNotNull()).groupBy(*group_by, column).count()
    )
    histogram_df = histogram_df.withColumnRenamed("count", "_rows")
    # Prepend a row with the group size so that a running sum propagates it to the whole group.
    sizes_df = histogram_df.groupBy(*group_by).agg(F.sum("_rows").alias("_size"))
    cumulative_df = with_running_totals(
        histogram_df.unionByName(sizes_df, allowMissingColumns=True).fillna(
            0, ["_rows", "_size"]
        ),
        group_by,
        [F.asc_nulls_first(column)],
        {"_reached": F.col("_rows"), "count": F.col("_size")},
    )
    scaled_rank = 100 * F.col("_reached")
    return cumulative_df.groupBy(*group_by, "count").agg(
        *(
            F.min(
                F.when(scaled_rank >= percentile * F.col("count"), F.col(column))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
