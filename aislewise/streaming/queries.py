"""Run the streaming jobs against the raw tables in a data directory.

Each query replays its table in several micro-batches and returns the job's stored output.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.plans.cart.events import REASON
from aislewise.plans.cart.reasons import ABANDONMENT_TABLE
from aislewise.plans.segments.queries import fit_and_save_model
from aislewise.sinks.lake import Lake
from aislewise.sources.streams import (
    replay,
    split_by_time,
    split_last_period,
    temporary_inbox,
)
from aislewise.sources.tables import load_table
from aislewise.streaming import (
    cart_archive,
    cart_counts,
    cart_windows,
    dead_letters,
    order_files,
    recommendations,
    supply_boards,
)
from aislewise.workspace import materialize

_log = logging.getLogger(__name__)


def cart_abandonment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published running counts of abandonment reasons."""
    lake = Lake.fresh(spark)
    with replay(spark, data_dir, "cart_events") as messages:
        cart_counts.start_reason_counts(messages, lake).awaitTermination()
    return lake.serving.read(ABANDONMENT_TABLE)


def cart_abandonment_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts when the job stops a week early, and after checkpoint recovery."""
    lake = Lake.fresh(spark)
    messages = load_table(spark, data_dir, "cart_events")
    snapshots = []
    with temporary_inbox(messages) as inbox:
        for period_df in split_last_period(
            messages, "enqueued_time", timedelta(hours=168)
        ):
            inbox.deliver(period_df)
            cart_counts.start_reason_counts(
                inbox.stream(), lake, console_rows=0
            ).awaitTermination()
            snapshots.append(materialize(lake.serving.read(ABANDONMENT_TABLE)))
    stop_counts = snapshots[0].toDF("earlier_reason", "count_at_stop")
    final_counts = snapshots[1]
    return (
        final_counts.join(
            stop_counts, F.col(REASON).eqNullSafe(F.col("earlier_reason")), "left"
        )
        .select(REASON, "count_at_stop", "count")
        .fillna({"count_at_stop": 0})
    )


def cart_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reason counts after deduplicating redelivered messages."""
    lake = Lake.fresh(spark)
    with replay(spark, data_dir, "cart_events") as messages:
        cart_counts.start_distinct_counts(messages, lake).awaitTermination()
    return lake.serving.read(cart_counts.DISTINCT_COUNTS_TABLE)


def cart_segment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reason counts per customer segment, scored with the model trained on the survey."""
    lake = Lake.fresh(spark)
    model = fit_and_save_model(spark, data_dir, lake)
    with replay(spark, data_dir, "cart_events") as messages:
        cart_counts.start_segment_counts(messages, model, lake).awaitTermination()
    return lake.serving.read(cart_counts.SEGMENT_COUNTS_TABLE)


def frequent_reasons_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reasons with at least 0.2% of the messages, estimated with bounded state."""
    lake = Lake.fresh(spark)
    with replay(spark, data_dir, "cart_events") as messages:
        cart_counts.start_frequent_reasons(messages, lake).awaitTermination()
    return lake.serving.read(cart_counts.FREQUENT_REASONS_TABLE)


def abandonment_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly reason counts, including all late messages."""
    lake = Lake.fresh(spark)
    with replay(spark, data_dir, "cart_events") as messages:
        cart_windows.start_hourly_trend(messages, lake).awaitTermination()
    return cart_windows.read_hourly_trend(spark, lake)


def abandonment_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final reason counts for closed hourly windows; the last few windows remain open.

    Messages are replayed in event-time periods. In file order, most would be behind the watermark.
    """
    lake = Lake.fresh(spark)
    messages = load_table(spark, data_dir, "cart_events")
    with temporary_inbox(messages) as inbox:
        for period_df in split_by_time(messages, "enqueued_time"):
            inbox.deliver(period_df)
            query = cart_windows.start_closed_hours(inbox.stream(), lake)
            query.awaitTermination()
            _log.info(
                "Dropped %d late rows", cart_windows.count_dropped_late_rows(query)
            )
    return cart_windows.read_closed_hours(spark, lake)


def cart_dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that were quarantined because they have no abandonment reason."""
    lake = Lake.fresh(spark)
    with replay(spark, data_dir, "cart_events") as messages:
        dead_letters.start_message_triage(messages, lake).awaitTermination()
    body_bytes = F.coalesce(F.octet_length("body"), F.lit(0)).alias("body_bytes")
    return dead_letters.read_dead_letters(spark, lake).select(
        "partition_id", "sequence_number", "publisher", "problem", body_bytes
    )


def cart_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily message archive, compacted a week before the last arrival and at the end."""
    lake = Lake.fresh(spark)
    deliveries = load_table(spark, data_dir, "cart_deliveries")
    history, last_week = split_last_period(
        deliveries, "arrived_at", timedelta(hours=168)
    )
    with temporary_inbox(deliveries) as inbox:
        for period_dfs in (split_by_time(history, "arrived_at"), [last_week]):
            for period_df in period_dfs:
                inbox.deliver(period_df)
                cart_archive.start_appending(inbox.stream(), lake).awaitTermination()
            cart_archive.compact_archive(spark, lake)
    return cart_archive.read_archive(spark, lake)


def recommendation_effectiveness_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the recommendation report over the stored survey and its streamed next wave."""
    lake = Lake.fresh(spark)
    history = load_table(spark, data_dir, "survey_responses")
    with replay(spark, data_dir, "survey_next_wave") as responses:
        recommendations.start_effectiveness_report(
            history, responses, lake
        ).awaitTermination()
    return lake.serving.read(recommendations.LIVE_EFFECTIVENESS_TABLE)


def order_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary of orders per warehouse and status after all updates."""
    lake = Lake.fresh(spark)
    with replay(spark, data_dir, "supply_order_updates") as updates:
        supply_boards.start_status_board(updates, lake).awaitTermination()
    return lake.serving.read(supply_boards.STATUS_BOARD_TABLE)


def reorder_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder alerts that remain open after all stock counts are processed."""
    lake = Lake.fresh(spark)
    with replay(spark, data_dir, "inventory_raw") as stock_counts:
        supply_boards.start_reorder_alerts(stock_counts, lake).awaitTermination()
    return supply_boards.read_open_reorder_alerts(spark, lake)


def curate_order_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated orders after loading all order files, including corrections."""
    lake = Lake.fresh(spark)
    with replay(spark, data_dir, "landing_files") as deliveries:
        order_files.start_order_file_curation(deliveries, lake).awaitTermination()
    return order_files.read_delivered_orders(spark, lake)
