"""Forecast each warehouse's daily demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import sum_or_zero
from aislewise.operators.frames import grand_total
from aislewise.plans.supply.demand import lookback_start_date
from aislewise.workspace import materialize

HISTORY_WEEKS = 8


def daily_units(orders: DataFrame) -> DataFrame:
    """Sum the ``units`` ordered per ``warehouse`` and ``order_date``, excluding returns."""
    valid_orders = orders.filter(
        F.col("order_date").isNotNull() & (F.col("order_qty") > 0)
    )
    return valid_orders.groupBy("warehouse", "order_date").agg(
        F.sum("order_qty").alias("units")
    )


def forecast_demand(
    daily_demand: DataFrame, start_date: Column, horizon_days: int
) -> DataFrame:
    """Forecast daily demand per warehouse from ``start_date``, using only earlier data.

    Per-warehouse weekday means are noisy because each is based on only eight days. James-Stein
    shrinkage moves them toward a pooled estimate (the warehouse's demand level times the global
    weekday seasonality) by the fraction of their deviation that is explained by noise.
    """
    history = daily_demand.filter(F.col("order_date") < start_date)
    recent_demand = history.filter(
        F.col("order_date") >= F.date_sub(start_date, 7 * HISTORY_WEEKS)
    )
    forecast_dates = F.explode(
        F.sequence(start_date, F.date_add(start_date, horizon_days - 1))
    )
    return (
        history.select("warehouse")
        .distinct()
        .withColumn("forecast_date", forecast_dates)
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(_estimate_weekday_demand(recent_demand), ["warehouse", "weekday"], "left")
        .select("warehouse", "forecast_date", "forecast_units")
        .fillna({"forecast_units": 0.0})
    )


def backtest_forecast(orders: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Hold out the last ``horizon_days`` of cleaned orders and return forecast and actual units."""
    demand = materialize(daily_units(orders))
    forecast = forecast_demand(
        demand, lookback_start_date(demand, horizon_days), horizon_days
    )
    actuals = demand.toDF("warehouse", "forecast_date", "actual_units")
    return (
        forecast.join(actuals, ["warehouse", "forecast_date"], "left")
        .select(*actuals.columns, "forecast_units")
        .fillna({"actual_units": 0})
    )


def _estimate_weekday_demand(recent_demand: DataFrame) -> DataFrame:
    demand = recent_demand.select(
        "warehouse", F.weekday("order_date").alias("weekday"), "units"
    )
    all_weekdays = demand.select(
        "warehouse", F.explode(F.lit(list(range(7)))).alias("weekday")
    )
    # Days without orders have no row, so divide by the number of weeks to compute the moments.
    mean = sum_or_zero("units") / HISTORY_WEEKS
    mean_square = sum_or_zero(F.col("units") ** 2) / HISTORY_WEEKS
    warehouse_stats = (
        demand.unionByName(all_weekdays, allowMissingColumns=True)
        .groupBy("warehouse", "weekday")
        .agg(
            mean.alias("mean"),
            ((mean_square - mean**2) / (HISTORY_WEEKS - 1)).alias("noise"),
        )
    )
    weekday_totals = demand.groupBy("weekday").agg(
        F.sum("units").alias("weekday_units")
    )
    window = Window.partitionBy("warehouse")
    pooled = (
        F.sum("mean").over(window)
        * F.col("weekday_units")
        / grand_total(demand, "units")
    )
    deviation = F.col("mean") - F.col("pooled")
    shrinkage = F.try_divide(
        F.sum("noise").over(window), F.sum(deviation**2).over(window)
    )
    weight = F.least(F.greatest(1 - shrinkage, F.lit(0.0)), F.lit(1.0))
    return (
        warehouse_stats.join(F.broadcast(weekday_totals), "weekday", "left")
        .fillna({"weekday_units": 0})
        .withColumn("pooled", pooled)
        .select(
            "warehouse",
            "weekday",
            (F.col("pooled") + weight * deviation).alias("forecast_units"),
        )
    )
