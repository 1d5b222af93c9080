"""Compare suppliers and their transport costs.

Cleaning fills missing costs with 0, so the cost metrics here only include positive costs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import sum_where
from aislewise.operators.joins import Lookup
from aislewise.operators.ranking import exact_percentiles
from aislewise.plans.supply.curation import needs_reorder


def build_scorecard(lots: DataFrame) -> DataFrame:
    """Aggregate current stock, reorder rate and transport costs per supplier."""
    return lots.groupBy("supplier").agg(
        F.count("*").alias("lots"),
        F.count_distinct("product").alias("products"),
        F.count_distinct("warehouse").alias("warehouses"),
        F.sum("stock_level").alias("stock_units"),
        F.avg(needs_reorder().cast("int")).alias("reorder_rate"),
        sum_where(_has_cost(), "transport_cost").alias("total_transport_cost"),
        F.avg(F.when(_has_cost(), F.col("transport_cost"))).alias("avg_transport_cost"),
    )


def estimate_cost_percentiles(inventory: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 cost per supplier, with relative rank error ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "transport_cost", list(quantiles.values()), accuracy
    )
    supplier_stats = (
        inventory.filter(_has_cost())
        .groupBy("supplier")
        .agg(F.count("*").alias("cost_rows"), estimates.alias("costs"))
    )
    return supplier_stats.select(
        "supplier",
        "cost_rows",
        *(F.col("costs")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def find_cost_outliers(inventory: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return costs above their supplier's upper fence, ``Q3 + iqr_multiplier * IQR``."""
    costs = inventory.filter(F.col("supplier").isNotNull() & _has_cost()).select(
        "inventory_id", "supplier", "last_updated", "transport_cost"
    )
    quartiles = exact_percentiles(
        costs, ["supplier"], "transport_cost", {"q1": 25, "q3": 75}
    )
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    return (
        Lookup.of(quartiles.select("supplier", upper_fence.alias("upper_fence")))
        .join_to(costs, ["supplier"], "inner")
        .filter(F.col("transport_cost") > F.col("upper_fence"))
        .select(*costs.columns, "upper_fence")
    )


def _has_cost() -> Column:
    return F.col("transport_cost") > 0
