"""Running totals, lags and run numbers within ordered groups of any size.

A window function sorts each group in a single task. These operators range-partition by both the
group and sort keys, which splits a large group into consecutive *slices*. The window is evaluated
within each slice, then corrected using the preceding slices. The corrections depend only on each
slice's first and last row, so they take one row per shuffle partition and can be broadcast.

In all functions, ``order_by`` must order each group without ties, a null key forms a regular
group, and an empty ``group_by`` treats the whole DataFrame as one group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aislewise.session import get_shuffle_partitions
from aislewise.workspace import materialize

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named expression in ``totals``."""
    sliced_df, window = _partition_into_slices(df, group_by, order_by)
    local_sums = {
        name: F.sum(expr).over(_cumulative_window(window))
        for name, expr in totals.items()
    }
    offsets = {name: _sum_of_earlier_slices(name) for name in totals}
    propagated_df = _propagate_across_slices(
        sliced_df.withColumns(local_sums), group_by, list(totals), offsets
    )
    return propagated_df.select(
        *df.columns,
        *(
            _null_safe_add(F.col(name), F.col(f"_carry.{name}")).alias(name)
            for name in totals
        ),
    )


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    column: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``column`` value as ``output_col``; null for a group's first row."""
    sliced_df, window = _partition_into_slices(df, group_by, order_by)
    lagged_df = sliced_df.withColumn(output_col, F.lag(column).over(window))
    propagated_df = _propagate_across_slices(
        lagged_df,
        group_by,
        [column],
        {output_col: F.lag(column).over(_slice_boundary_window())},
    )
    previous = F.when(F.col("_position") == 1, F.col(f"_carry.{output_col}")).otherwise(
        F.col(output_col)
    )
    return propagated_df.select(*df.columns, previous.alias(output_col))


def with_run_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    column: str,
    output_col: str,
) -> DataFrame:
    """Number the runs of consecutive equal ``column`` values, starting from 1 in each group."""
    sliced_df, window = _partition_into_slices(df, group_by, order_by)
    is_run_start = (~_equals_previous(column, window)).cast("int")
    numbered_df = sliced_df.withColumn("_starts_run", is_run_start).withColumn(
        output_col, F.sum("_starts_run").over(_cumulative_window(window))
    )
    # A run that spans a slice boundary is counted in both slices, so subtract the duplicate.
    spans_boundary = ~F.col("_is_last") & _equals_previous(
        column, _slice_boundary_window()
    )
    offset = _sum_of_earlier_slices(output_col) - F.count_if(spans_boundary).over(
        _cumulative_window(_slice_boundary_window())
    )
    propagated_df = _propagate_across_slices(
        numbered_df, group_by, [column, output_col], {output_col: offset}
    )
    run_number = F.col(output_col) + F.coalesce(f"_carry.{output_col}", F.lit(0))
    return propagated_df.select(*df.columns, run_number.alias(output_col))


def _partition_into_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> tuple[DataFrame, WindowSpec]:
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    # Partition by ID, since the window's hash partitioning would put several slices in one task.
    sliced_df = partitioned_df.withColumn(
        "_slice", F.spark_partition_id()
    ).repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
    return sliced_df.withColumn("_position", F.row_number().over(window)), window


def _propagate_across_slices(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    carry_exprs: Mapping[str, Column],
) -> DataFrame:
    """Evaluate ``carry_exprs`` on slice boundary rows and join them to each slice's first group."""
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    materialized_df = materialize(df)
    group_key = F.struct(*group_by)
    boundary_row = F.struct(group_key.alias("_group"), "_position", *columns)
    boundaries_df = (
        materialized_df.groupBy("_slice")
        .agg(F.array(F.min(boundary_row), F.max(boundary_row)).alias("_edges"))
        .select("_slice", F.posexplode("_edges").alias("_end", "_edge"))
        .select("_slice", (F.col("_end") == 1).alias("_is_last"), "_edge.*")
    )
    corrections_df = (
        boundaries_df.withColumn(
            "_carry",
            F.struct(*(expr.alias(name) for name, expr in carry_exprs.items())),
        )
        .filter(~F.col("_is_last"))
        .select(F.col("_slice").alias("_into"), "_group", "_carry")
    )
    join_condition = (F.col("_slice") == F.col("_into")) & (
        group_key == F.col("_group")
    )
    return materialized_df.join(F.broadcast(corrections_df), join_condition, "left")


def _null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as ``sum`` does."""
    return F.coalesce(left + right, left, right)


def _slice_boundary_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice", "_is_last")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sum_of_earlier_slices(total_col: str) -> Column:
    return F.sum(F.when(F.col("_is_last"), F.col(total_col))).over(
        _cumulative_window(_slice_boundary_window())
    )


def _equals_previous(column: str, window: WindowSpec) -> Column:
    has_previous = F.row_number().over(window) > 1
    return has_previous & F.col(column).eqNullSafe(F.lag(column).over(window))
