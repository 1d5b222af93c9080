"""Compare stock with order demand per warehouse and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import sum_or_zero
from aislewise.operators.joins import as_of_join, salted_join
from aislewise.operators.ordered import with_running_totals
from aislewise.plans.supply.demand import filter_demand_orders, lookback_start_date
from aislewise.plans.supply.inventory import get_latest_counts
from aislewise.workspace import materialize

ITEM_KEY = ("warehouse", "product")
OPEN_STATUSES = ("PENDING", "DELAYED")


def days_of_cover(orders: DataFrame, lots: DataFrame, days: int = 28) -> DataFrame:
    """Compute days of stock cover per item, based on demand in the last ``days`` days of orders.

    Items with no demand have null ``days_of_cover``; items with no stock records have 0 ``lots``.
    """
    recent = filter_demand_orders(
        orders.filter(F.col("order_date") >= lookback_start_date(orders, days))
    )
    items = (
        lots.select(*ITEM_KEY, "stock_level")
        .unionByName(recent.select(*ITEM_KEY, "order_qty"), allowMissingColumns=True)
        .groupBy(*ITEM_KEY)
        .agg(
            F.count("stock_level").alias("lots"),
            sum_or_zero("stock_level").alias("stock_units"),
            sum_or_zero("order_qty").alias("demand_units"),
        )
    )
    on_hand = F.greatest("stock_units", F.lit(0))
    return items.withColumn(
        "days_of_cover", F.try_divide(float(days) * on_hand, "demand_units")
    )


def with_stock_at_order_time(orders: DataFrame, counts: DataFrame) -> DataFrame:
    """As-of join each order to its item's latest stock totals from before the order date."""
    selected = orders.select(
        "order_id", *ITEM_KEY, "order_date", "order_qty", "delivery_status"
    )
    joined = as_of_join(
        selected, build_stock_history(counts), ITEM_KEY, "order_date", "last_counted"
    )
    return joined.fillna({"known_lots": 0})


def build_stock_history(counts: DataFrame) -> DataFrame:
    """Compute the cumulative lot count and sum of latest stock levels per item and count date.

    Each stock count contributes its delta from the lot's previous count, so a running sum by date
    gives the total without evaluating every lot on every date.
    """
    lot_key = (*ITEM_KEY, "inventory_id")
    dated_counts = counts.dropna(subset="last_updated").select(
        *lot_key,
        F.col("last_updated").alias("last_counted"),
        "counted_at",
        "stock_level",
    )
    previous_level = F.lag("stock_level").over(
        Window.partitionBy(*lot_key).orderBy("last_counted")
    )
    daily_deltas = (
        get_latest_counts(dated_counts, [*lot_key, "last_counted"])
        .withColumn("level_before", previous_level)
        .groupBy(*ITEM_KEY, "last_counted")
        .agg(
            F.count_if(F.col("level_before").isNull()).alias("new_lots"),
            (F.sum("stock_level") - sum_or_zero("level_before")).alias("change"),
        )
    )
    running_window = Window.partitionBy(*ITEM_KEY).orderBy("last_counted")
    return daily_deltas.select(
        *ITEM_KEY,
        F.sum("new_lots").over(running_window).alias("known_lots"),
        F.sum("change").over(running_window).alias("stock_units"),
        "last_counted",
    )


def allocate_stock_fifo(orders: DataFrame, lots: DataFrame) -> DataFrame:
    """Allocate each item's current stock to open orders, oldest first, and flag those covered.

    Rows with the same order date and ID share a queue position, so either all or none are covered.
    """
    output_cols = ("order_id", *ITEM_KEY, "order_date", "order_qty")
    sort_key = F.struct(
        F.col("order_date").isNull().alias("undated"), "order_date", "order_id"
    )
    open_orders = filter_demand_orders(
        orders.filter(F.col("status").isin(*OPEN_STATUSES))
    )
    queued_orders = materialize(open_orders.select(*output_cols)).withColumn(
        "place", sort_key
    )
    # Stock rows have a null sort key and sort first, so the running sum carries stock forward.
    position_totals = (
        queued_orders.select(*ITEM_KEY, "place", "order_qty")
        .unionByName(
            lots.filter(F.col("stock_level") > 0).select(*ITEM_KEY, "stock_level"),
            allowMissingColumns=True,
        )
        .groupBy(*ITEM_KEY, "place")
        .agg(
            sum_or_zero("order_qty").alias("ordered"),
            sum_or_zero("stock_level").alias("stock"),
        )
    )
    running_totals = with_running_totals(
        position_totals,
        ITEM_KEY,
        ["place"],
        {"queued_units": F.col("ordered"), "stock_units": F.col("stock")},
    )
    return salted_join(
        queued_orders, running_totals, [*ITEM_KEY, "place"], "inner"
    ).select(
        *output_cols,
        "queued_units",
        "stock_units",
        (F.col("queued_units") <= F.col("stock_units")).alias("covered"),
    )
