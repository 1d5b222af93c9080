"""Track the frequent values of a column in a table of bounded size.

Implements the mergeable Misra-Gries summary from Agarwal et al., "Mergeable Summaries"
(PODS 2012). A summary has the columns ``item`` and ``count``. It holds at most ``capacity`` items,
plus one null-item row for the residual count that is no longer attributed to any item. Each count
is underestimated by at most that residual divided by ``capacity + 1``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import sum_or_zero
from aislewise.operators.frames import grand_total
from aislewise.workspace import materialize

SUMMARY_SCHEMA = "item string, count bigint"


def update_summary(
    summary_df: DataFrame, df: DataFrame, column: str, capacity: int
) -> DataFrame:
    """Merge the non-null values of ``column`` into the summary and return the result."""
    new_items_df = df.select(
        F.col(column).alias("item"), F.lit(1).alias("count")
    ).dropna()
    counts_df = materialize(
        summary_df.unionByName(new_items_df)
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    top_df = counts_df.dropna().orderBy(F.desc("count"), "item").limit(capacity + 1)
    cutoff_df = top_df.select(
        F.when(F.count("*") > capacity, F.min("count")).otherwise(0)
    )
    retained_df = top_df.withColumn(
        "count", F.col("count") - cutoff_df.scalar()
    ).filter("count > 0")
    residual_df = retained_df.select(sum_or_zero("count").alias("kept")).select(
        F.lit(None).cast("string").alias("item"),
        (grand_total(counts_df, "count") - F.col("kept")).alias("count"),
    )
    return retained_df.unionByName(residual_df)


def frequent_items(summary_df: DataFrame, capacity: int, min_share: float) -> DataFrame:
    """Return all items with at least ``min_share`` of occurrences, allowing false positives."""
    max_error = grand_total(summary_df.filter(F.col("item").isNull()), "count") / (
        capacity + 1
    )
    share_upper_bound = (F.col("count") + max_error) / grand_total(summary_df, "count")
    return summary_df.dropna().filter(share_upper_bound >= min_share)
