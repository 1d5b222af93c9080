"""Streaming supply chain views: orders by status and open reorder alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.plans.supply.curation import clean_orders, is_delayed, shortfall
from aislewise.plans.supply.inventory import get_latest_counts, stock_counts
from aislewise.plans.supply.updates import UPDATE_ORDER
from aislewise.sinks.change_log import ChangeLog
from aislewise.sinks.lake import Lake
from aislewise.streaming.keyed_state import update_state
from aislewise.streaming.runner import add_to_totals, for_each_batch

STATUS_BOARD_TABLE = "order_status_board"
REORDER_ALERTS = "reorder_alerts"

_LOT_COLUMNS = ("inventory_id", "warehouse", "product", "stock_level", "reorder_level")
_ALERT_SCHEMA = (
    "inventory_id string, warehouse string, product string, stock_level int, reorder_level int, "
    "shortfall bigint"
)


def start_status_board(
    raw_updates: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain order, unit and delayed order totals per warehouse and current status.

    The state holds each order's latest update. A changed order is subtracted from its old group
    and added to its new one, so the totals update incrementally without a full recompute.
    """
    checkpoint_dir = lake.checkpoint(STATUS_BOARD_TABLE)
    group_cols = ["warehouse", "status"]

    def update_board(batch_df: DataFrame, batch_id: int) -> None:
        update_struct = F.struct(*UPDATE_ORDER, *group_cols, "order_qty", "delayed")
        latest_df = batch_df.groupBy("order_id").agg(
            F.max(update_struct).alias("value")
        )
        changes_df = update_state(
            latest_df, ["order_id"], F.greatest, f"{checkpoint_dir}/orders", batch_id
        )
        unpivoted_df = changes_df.unpivot(
            "order_id", ["before", "after"], "side", "order"
        ).dropna()
        sign = F.when(F.col("side") == "after", 1).otherwise(-1).cast("bigint")
        deltas_df = unpivoted_df.select(
            *(f"order.{name}" for name in group_cols),
            sign.alias("orders"),
            (sign * F.col("order.order_qty")).alias("units"),
            (sign * F.col("order.delayed").cast("int")).alias("delayed_orders"),
        )
        totals_df = add_to_totals(
            deltas_df, group_cols, f"{checkpoint_dir}/board", batch_id
        )
        lake.serving.replace(STATUS_BOARD_TABLE, totals_df.filter("orders > 0"))

    cleaned_df = clean_orders(raw_updates).select(
        "order_id",
        *UPDATE_ORDER,
        *group_cols,
        "order_qty",
        is_delayed().alias("delayed"),
    )
    return for_each_batch(cleaned_df, "append", update_board, checkpoint_dir, every)


def start_reorder_alerts(
    raw_inventory: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain a table with one alert per lot whose latest stock count is below its reorder level.

    The state holds each lot's latest count, so late-arriving older counts have no effect. Each
    batch upserts or deletes alerts only for the lots it contains.
    """

    def merge_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        has_enough_stock = F.col("shortfall") <= 0
        _get_alerts_change_log(batch_df.sparkSession, lake).write(
            batch_df.hint("rebalance"), deletes=has_enough_stock
        )

    latest_counts_df = get_latest_counts(
        stock_counts(raw_inventory).select(*_LOT_COLUMNS, "counted_at")
    )
    changes_df = latest_counts_df.withColumn("shortfall", shortfall())
    return for_each_batch(
        changes_df, "update", merge_alerts, lake.checkpoint(REORDER_ALERTS), every
    )


def read_open_reorder_alerts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the currently open reorder alerts."""
    return _get_alerts_change_log(spark, lake).read()


def _get_alerts_change_log(spark: SparkSession, lake: Lake) -> ChangeLog:
    return ChangeLog(
        spark, lake.curated(REORDER_ALERTS), _ALERT_SCHEMA, ["inventory_id"]
    )
