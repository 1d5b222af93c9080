"""Delivery performance metrics for cleaned orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import sum_where
from aislewise.functions.dates import month_start
from aislewise.operators.ranking import exact_percentiles
from aislewise.plans.supply.curation import is_delayed


def compute_performance_rollup(orders: DataFrame) -> DataFrame:
    """Roll up volume, delay rate and delivery time by region, warehouse and month.

    ``rollup_level`` is the number of rolled-up columns, from 0 (detail) to 3 (grand total). The
    mean delivery time excludes orders with an unknown delivery time.
    """
    dimensions = ("region", "warehouse", "order_month")
    has_delivery_time = F.col("delivery_time_days") > 0
    # Pre-aggregate to the finest grain, since rollup replicates its input once per level.
    monthly = (
        orders.withColumn("order_month", month_start(F.col("order_date")))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("orders"),
            F.sum("order_qty").alias("units"),
            F.count_if(is_delayed()).alias("delayed"),
            F.count_if(has_delivery_time).alias("timed"),
            sum_where(has_delivery_time, "delivery_time_days").alias("days"),
        )
    )
    totals = monthly.rollup(*dimensions).agg(
        F.bit_count(F.grouping_id()).alias("rollup_level"),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("delayed").alias("delayed_orders"),
        (F.sum("delayed") / F.sum("orders")).alias("delay_rate"),
        F.try_divide(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"),
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def compute_route_percentiles(orders: DataFrame) -> DataFrame:
    """Compute exact percentiles of known delivery times per warehouse and region."""
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99, "max_days": 100}
    valid = orders.filter(F.col("delivery_time_days") > 0)
    routes = exact_percentiles(
        valid, ["warehouse", "region"], "delivery_time_days", percentiles
    )
    return routes.withColumnRenamed("count", "orders")


def orders_in_transit(orders: DataFrame) -> DataFrame:
    """Compute in-transit orders and units per warehouse on each order or delivery date.

    Each order increments a running total on its order date and decrements it on its delivery date,
    so the cost is independent of transit duration.
    """
    events = orders.filter(F.col("delivery_date") > F.col("order_date")).unpivot(
        ["warehouse", "order_qty"],
        ["order_date", "delivery_date"],
        "event",
        "activity_date",
    )
    is_placed = F.col("event") == "order_date"
    daily = events.groupBy("warehouse", "activity_date").agg(
        F.count_if(is_placed).alias("placed"),
        F.count_if(~is_placed).alias("delivered"),
        (sum_where(is_placed, "order_qty") - sum_where(~is_placed, "order_qty")).alias(
            "net_units"
        ),
    )
    running_window = Window.partitionBy("warehouse").orderBy("activity_date")
    return daily.withColumns(
        {
            "orders_in_transit": F.sum(F.col("placed") - F.col("delivered")).over(
                running_window
            ),
            "units_in_transit": F.sum("net_units").over(running_window),
        }
    ).drop("net_units")
