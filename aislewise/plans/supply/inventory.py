"""Derive inventory state from stock counts that arrive duplicated and out of order.

A *lot* is one ``inventory_id``. Its state at any time is its latest count as of that time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.dates import month_start
from aislewise.functions.parsing import parse_wall_time
from aislewise.operators.ranking import with_rank
from aislewise.operators.versions import first_per_key
from aislewise.plans.supply.curation import clean_inventory, needs_reorder, shortfall
from aislewise.workspace import materialize

# Break timestamp ties conservatively, by lowest stock level; the rest only ensure determinism.
_TIE_BREAKERS = (
    "stock_level",
    "reorder_level",
    "warehouse",
    "product",
    "supplier",
    "transport_cost",
)


def stock_counts(raw_inventory: DataFrame) -> DataFrame:
    """Clean raw inventory, preserving each count's full timestamp in ``counted_at``."""
    timestamped = raw_inventory.withColumn(
        "counted_at", parse_wall_time(F.col("last_updated"))
    )
    return clean_inventory(timestamped)


def get_latest_counts(
    counts: DataFrame, keys: Sequence[str] = ("inventory_id",)
) -> DataFrame:
    """Return the latest stock count per key (batch or streaming). Null timestamps rank oldest."""
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("counted_at")
    tie_breakers = [name for name in _TIE_BREAKERS if name in counts.columns]
    return first_per_key(counts, keys, [age.isNull(), age, *tie_breakers]).drop(
        "counted_at"
    )


def build_reorder_list(lots: DataFrame) -> DataFrame:
    """Rank each warehouse's shortfalls per product and supplier; ``priority`` 1 is the largest."""
    shortfalls = (
        lots.filter(needs_reorder())
        .groupBy("warehouse", "product", "supplier")
        .agg(
            F.count("*").alias("lots"),
            F.count_if(F.col("stock_level") <= 0).alias("empty_lots"),
            F.sum(shortfall()).alias("shortfall"),
        )
    )
    order_by = [F.desc("shortfall"), "product", "supplier"]
    ranked = with_rank(shortfalls, ["warehouse"], order_by, "priority")
    return ranked.withColumn("priority", F.col("priority").cast("int"))


def compute_month_end_stock(counts: DataFrame) -> DataFrame:
    """Compute month-end lots, units and low-stock lots per warehouse for each month with a count.

    Individual lots are never forward-filled into months in which they were not counted. Their
    deltas are aggregated per warehouse first, and only the running totals are forward-filled.
    """
    measures = ("lots", "stock_units", "short_lots")
    deltas = materialize(_compute_monthly_deltas(counts))
    month_window = Window.partitionBy("warehouse").orderBy("month")
    last_month = deltas.select(F.max("month")).scalar()
    running_totals = deltas.select(
        "warehouse",
        F.col("month").alias("since"),
        F.add_months(F.lead("month").over(month_window), -1).alias("until"),
        *(F.sum(name).over(month_window).alias(name) for name in measures),
    )
    months = F.sequence(
        "since", F.coalesce("until", last_month), F.expr("INTERVAL 1 MONTH")
    )
    return (
        running_totals.filter(F.col("lots") > 0)
        .withColumn("months", months)
        .withColumn("month", F.explode("months"))
        .join(deltas.select("month").distinct(), "month", "left_semi")
        .select("warehouse", F.last_day("month").alias("month_end"), *measures)
    )


def _compute_monthly_deltas(counts: DataFrame) -> DataFrame:
    """Compute the net stock change per warehouse and month.

    A lot's closing count is added in its own month and subtracted in the month of its next count.
    """
    dated = counts.dropna(subset="last_updated").drop(
        "product", "supplier", "transport_cost"
    )
    closing_counts = get_latest_counts(
        dated.withColumn("enters", month_start(F.col("last_updated"))),
        ["inventory_id", "enters"],
    )
    next_count_month = F.lead("enters").over(
        Window.partitionBy("inventory_id").orderBy("enters")
    )
    movements = closing_counts.withColumn("leaves", next_count_month).unpivot(
        ["warehouse", "stock_level", "reorder_flag"],
        ["enters", "leaves"],
        "move",
        "month",
    )
    sign = F.when(F.col("move") == "enters", 1).otherwise(-1).cast("bigint")
    return (
        movements.dropna(subset="month")
        .groupBy("warehouse", "month")
        .agg(
            F.sum(sign).alias("lots"),
            F.sum(sign * F.col("stock_level")).alias("stock_units"),
            F.sum(sign * needs_reorder().cast("int")).alias("short_lots"),
        )
    )
