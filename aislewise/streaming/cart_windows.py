"""Hourly counts of abandonment reasons, with two strategies for handling late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.dates import utc_date
from aislewise.plans.cart.events import REASON, parse_reasons
from aislewise.plans.cart.trends import windowed_counts
from aislewise.sinks.datasets import (
    get_partition_values,
    read_dataset,
    replace_partitions,
)
from aislewise.sinks.lake import Lake
from aislewise.streaming.runner import (
    cached,
    checkpointed_writer,
    for_each_batch,
    write_ahead,
)

HOURLY_TREND = "abandonment_hourly"
CLOSED_HOURS = "abandonment_closed_hours"

_TREND_KEY = ("day", "window_start", "window_end", REASON)
_HOUR_SCHEMA = (
    f"window_start timestamp, window_end timestamp, {REASON} string, count bigint"
)


def start_hourly_trend(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert hourly counts without a watermark, so late messages update their stored window.

    No messages are dropped, but state grows with the number of windows. Each batch rewrites only
    the date partitions that contain an updated window.
    """
    checkpoint = lake.checkpoint(HOURLY_TREND)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates:
            is_affected_day = F.col("day").isin(get_partition_values(updates, "day"))
            # Running counts never decrease, so the maximum is the latest value.
            merged = (
                _read_stored_trend(batch_df.sparkSession, lake)
                .filter(is_affected_day)
                .unionByName(updates)
                .repartitionByRange(*_TREND_KEY)
                .groupBy(*_TREND_KEY)
                .agg(F.max("count").alias("count"))
            )
            staged = write_ahead(merged, checkpoint, batch_id)
            replace_partitions(staged, lake.curated(HOURLY_TREND), "day")

    hourly_counts = windowed_counts(parse_reasons(messages))
    counts_with_day = hourly_counts.withColumn("day", utc_date(F.col("window_start")))
    return for_each_batch(counts_with_day, "update", upsert_batch, checkpoint, every)


def read_hourly_trend(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the counts that ``start_hourly_trend`` has written so far."""
    return _read_stored_trend(spark, lake).drop("day")


def start_closed_hours(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    allowed_delay: str = "6 hours",
) -> StreamingQuery:
    """Append each hourly window's counts once, when event time passes its end by ``allowed_delay``.

    Only open windows are kept in state. Late messages for a closed window are dropped.
    """
    events = parse_reasons(messages).withWatermark("enqueued_time", allowed_delay)
    checkpoint = lake.checkpoint(CLOSED_HOURS)
    writer = checkpointed_writer(windowed_counts(events), "append", checkpoint, every)
    return writer.start(lake.curated(CLOSED_HOURS), format="parquet")


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count the rows dropped by the watermark in the query's recent batches.

    Spark counts them after aggregating each batch by hour and reason, not per message.
    """
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    return sum(op.numRowsDroppedByWatermark for op in operators)


def read_closed_hours(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the hourly windows that ``start_closed_hours`` has closed so far."""
    return read_dataset(spark, lake.curated(CLOSED_HOURS), _HOUR_SCHEMA)


def _read_stored_trend(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_dataset(spark, lake.curated(HOURLY_TREND), f"{_HOUR_SCHEMA}, day date")
