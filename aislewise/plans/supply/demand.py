"""Demand metrics by product, region and period, computed from cleaned orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import exact_product
from aislewise.functions.dates import day_range_window, month_start, week_start
from aislewise.operators.frames import grand_total
from aislewise.operators.ordered import with_running_totals
from aislewise.operators.ranking import top_per_group
from aislewise.plans.supply.curation import is_delayed
from aislewise.workspace import materialize

# A sketch keeps 2 ** 14 hashes: at most 128 KiB, for a standard error below one percent.
_SKETCH_LOG_SIZE = 14


def filter_demand_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null product and a positive quantity."""
    return orders.filter(F.col("product").isNotNull() & (F.col("order_qty") > 0))


def lookback_start_date(orders: DataFrame, days: int) -> Column:
    """Return the start of the ``days``-day window ending on the latest order date as a constant."""
    max_epoch_day = orders.select(F.unix_date(F.max("order_date"))).first()[0]
    return F.date_from_unix_date(F.lit(max_epoch_day).cast("int") - (days - 1))


def compute_weekly_demand(orders: DataFrame) -> DataFrame:
    """Compute weekly orders and units per product, with prior-week and rolling four-week units."""
    weekly = (
        orders.dropna(subset=["product", "order_date"])
        .groupBy("product", week_start(F.col("order_date")).alias("week_start"))
        .agg(F.count("*").alias("orders"), F.sum("order_qty").alias("units"))
    )
    previous_units = F.sum("units").over(
        day_range_window("product", "week_start", -7, -7)
    )
    rolling_units = F.sum("units").over(
        day_range_window("product", "week_start", -21, 0)
    )
    return weekly.withColumns(
        {
            "previous_units": F.coalesce(previous_units, F.lit(0)),
            "units_4w": rolling_units,
        }
    )


def get_top_products(orders: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by units per region, with their unit share and delay rate."""
    products = materialize(
        filter_demand_orders(orders)
        .groupBy("region", "product")
        .agg(
            F.sum("order_qty").alias("units"),
            F.avg(is_delayed().cast("int")).alias("delay_rate"),
        )
    )
    region_totals = products.groupBy("region").agg(F.sum("units").alias("region_units"))
    top = top_per_group(
        products, ["region"], [F.desc("units"), "product"], n, "product_rank"
    )
    share = (F.col("units") / F.col("region_units")).alias("unit_share")
    return top.join(region_totals, "region").select(
        "region", "product_rank", "product", "units", share, "delay_rate"
    )


def assign_abc_classes(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by units and assign ABC classes by the cumulative share ranked above each."""
    products = materialize(
        filter_demand_orders(orders)
        .groupBy("product")
        .agg(F.sum("order_qty").alias("units"))
    )
    ranked = with_running_totals(
        products,
        [],
        [F.desc("units"), "product"],
        {"product_rank": F.lit(1), "cumulative_units": F.col("units")},
    ).withColumn("all_units", grand_total(products, "units"))
    preceding_units_scaled = exact_product(
        F.col("cumulative_units") - F.col("units"), F.lit(100)
    )
    abc_class = (
        F.when(
            preceding_units_scaled
            < exact_product(F.col("all_units"), F.lit(a_percent)),
            "A",
        )
        .when(
            preceding_units_scaled
            < exact_product(F.col("all_units"), F.lit(b_percent)),
            "B",
        )
        .otherwise("C")
    )
    return ranked.select(
        "product",
        "units",
        "product_rank",
        (F.col("cumulative_units") / F.col("all_units")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def build_monthly_product_sketches(orders: DataFrame) -> DataFrame:
    """Count ``orders`` and build a theta sketch of ``products`` per region and month.

    A theta sketch depends only on the distinct values, so duplicates and row order have no effect.
    """
    return (
        orders.dropna(subset=["product", "order_date"])
        .groupBy("region", month_start(F.col("order_date")).alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            # Hash first because the sketch ignores empty strings, which are valid product names.
            F.theta_sketch_agg(F.xxhash64("product"), _SKETCH_LOG_SIZE).alias(
                "products"
            ),
        )
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct product counts per region and month, per region, and overall.

    Filter the monthly sketches first to cover any other period.
    """
    merged_sketch = F.theta_union_agg("products", _SKETCH_LOG_SIZE)
    return sketches.rollup("region", "order_month").agg(
        F.sum("orders").alias("orders"),
        F.theta_sketch_estimate(merged_sketch).alias("distinct_products"),
    )
