"""Address shortages by planning surplus transfers and reviewing reorder levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.text import spelling_key
from aislewise.operators.joins import Lookup
from aislewise.plans.supply.coverage import ITEM_KEY
from aislewise.plans.supply.curation import shortfall
from aislewise.plans.supply.demand import filter_demand_orders, lookback_start_date
from aislewise.workspace import materialize

_Z_95_ONE_SIDED = 1.645


def review_reorder_levels(
    orders: DataFrame,
    lots: DataFrame,
    days: int = 91,
    safety_factor: float = _Z_95_ONE_SIDED,
) -> DataFrame:
    """Compare each stocked item's reorder level with the level suggested by recent demand.

    The suggested level is the standard reorder point: lead time demand plus ``safety_factor``
    standard deviations. The feeds have no supplier lead times, so the warehouse's mean delivery
    time is used as a proxy. The suggested level is zero for items with no demand, and null for
    items with demand at a warehouse whose delivery time is unknown.
    """
    recent_orders = filter_demand_orders(
        orders.filter(F.col("order_date") >= lookback_start_date(orders, days))
    )
    lead_times = (
        recent_orders.filter(F.col("delivery_time_days") > 0)
        .groupBy("warehouse")
        .agg(F.avg("delivery_time_days").alias("lead_days"))
    )
    # Days without orders have no row, so divide by the lookback length to compute the moments.
    mean = F.sum("units") / days
    variance = F.greatest(F.sum(F.col("units") ** 2) / days - mean**2, F.lit(0.0))
    demand = (
        recent_orders.groupBy(*ITEM_KEY, "order_date")
        .agg(F.sum("order_qty").alias("units"))
        .groupBy(*ITEM_KEY)
        .agg(mean.alias("daily_units"), variance.alias("variance"))
    )
    levels = lots.groupBy(*ITEM_KEY).agg(F.sum("reorder_level").alias("reorder_level"))
    items = levels.join(demand, list(ITEM_KEY), "left").fillna(
        0.0, ["daily_units", "variance"]
    )
    effective_lead_days = F.when(
        F.col("daily_units") > 0, F.col("lead_days")
    ).otherwise(0.0)
    safety_stock = safety_factor * F.sqrt(F.col("variance") * effective_lead_days)
    return (
        Lookup.of(lead_times)
        .join_to(items, ["warehouse"])
        .select(
            *ITEM_KEY,
            "reorder_level",
            "daily_units",
            "lead_days",
            safety_stock.alias("safety_stock"),
            (F.col("daily_units") * effective_lead_days + safety_stock).alias(
                "suggested_level"
            ),
        )
    )


def plan_transfers(lots: DataFrame) -> DataFrame:
    """Plan transfers that cover shortfalls from other warehouses' surplus of the same product.

    Balances are first netted across spelling variants of a warehouse name, keeping the shortest.
    A surplus or shortfall with a blank warehouse or product cannot be transferred, so it is
    returned with ``outcome`` set to ``unassignable`` and a null counterpart warehouse.
    """
    item_shortfalls = lots.groupBy(*ITEM_KEY).agg(F.sum(shortfall()).alias("lacking"))
    name = F.min_by("warehouse", F.struct(F.length("warehouse"), "warehouse")).alias(
        "warehouse"
    )
    balances = materialize(
        item_shortfalls.withColumn("site", spelling_key(F.col("warehouse")))
        .groupBy("site", "product")
        .agg(name, F.sum("lacking").alias("lacking"))
        .filter("lacking != 0")
        .select(
            *ITEM_KEY,
            (F.col("lacking") > 0).alias("takes"),
            F.abs("lacking").alias("units"),
            ((F.col("site") == "") | (spelling_key(F.col("product")) == "")).alias(
                "is_blank"
            ),
            F.when(F.col("lacking") < 0, F.col("warehouse")).alias("from_warehouse"),
            F.when(F.col("lacking") > 0, F.col("warehouse")).alias("to_warehouse"),
        )
    )
    transfers = _match_balances(balances.filter("NOT is_blank"))
    unassignable = balances.filter("is_blank").select(*transfers.columns)
    return transfers.withColumn("outcome", F.lit("transfer")).unionByName(
        unassignable.withColumn("outcome", F.lit("unassignable"))
    )


def _match_balances(balances: DataFrame) -> DataFrame:
    """Match surpluses to shortfalls, given one balance per product and warehouse.

    Cumulative sums are computed separately for surpluses and shortfalls, largest first. Each
    interval between consecutive sums is one transfer, so there are fewer transfers than warehouses
    and no cross join of warehouses is needed. No transfer takes its source below its reorder level.
    """
    cumsum_window = Window.partitionBy("product", "takes").orderBy(
        F.desc("units"), "warehouse"
    )
    reverse_window = Window.partitionBy("product").orderBy(F.desc("end"), "takes")
    intervals = balances.withColumn("end", F.sum("units").over(cumsum_window)).select(
        "product",
        F.last("from_warehouse", ignorenulls=True)
        .over(reverse_window)
        .alias("from_warehouse"),
        F.last("to_warehouse", ignorenulls=True)
        .over(reverse_window)
        .alias("to_warehouse"),
        (F.col("end") - F.lead("end", default=0).over(reverse_window)).alias("units"),
    )
    return intervals.dropna().filter("units > 0")
