"""Transform the raw order and inventory feeds into typed, cleaned and flagged tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.parsing import parse_date, parse_int, parse_number
from aislewise.functions.scores import shortfall_flag, threshold_flag
from aislewise.functions.text import normalize_code, trim_label
from aislewise.operators.cleaning import CleaningRules

# The delivery SLA in days, and the flag values that dashboards filter on.
LATE_AFTER_DAYS = 5
DELAYED, ON_TIME = "Delayed", "On-Time"
REORDER, NO_REORDER = "Yes", "No"

CURATED_ORDERS_SCHEMA = (
    "order_id string, warehouse string, region string, product string, order_qty int, "
    "order_date date, delivery_date date, delivery_time_days int, status string, "
    "delivery_status string"
)

ORDER_RULES = CleaningRules(
    required=("order_id", "warehouse", "region"),
    converters={
        "warehouse": trim_label,
        "region": normalize_code,
        "product": trim_label,
        "order_qty": parse_int,
        "order_date": parse_date,
        "delivery_date": parse_date,
        "delivery_time_days": parse_int,
        "status": normalize_code,
    },
    defaults={"order_qty": 0, "delivery_time_days": 0},
)

INVENTORY_RULES = CleaningRules(
    required=("inventory_id", "warehouse", "product"),
    converters={
        "warehouse": trim_label,
        "product": trim_label,
        "stock_level": parse_int,
        "reorder_level": parse_int,
        "supplier": normalize_code,
        "last_updated": parse_date,
        "transport_cost": parse_number,
    },
    defaults={"stock_level": 0, "reorder_level": 0, "transport_cost": 0.0},
)


def clean_orders(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Clean batch or streaming orders and add ``delivery_status``.

    The flag depends only on ``delivery_time_days``. Missing values default to 0 (on time).
    """
    flag = threshold_flag(
        F.col("delivery_time_days"), late_after_days, DELAYED, ON_TIME
    )
    return ORDER_RULES.clean(raw).withColumn("delivery_status", flag)


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Clean batch or streaming stock counts and add ``reorder_flag``.

    A missing stock level defaults to 0, so it is flagged whenever the reorder level is positive.
    """
    flag = shortfall_flag(
        F.col("stock_level"), F.col("reorder_level"), REORDER, NO_REORDER
    )
    return INVENTORY_RULES.clean(raw).withColumn("reorder_flag", flag)


def is_delayed() -> Column:
    """Return a predicate for cleaned orders flagged as delayed."""
    return F.col("delivery_status") == DELAYED


def needs_reorder() -> Column:
    """Return a predicate for cleaned stock counts flagged for reordering."""
    return F.col("reorder_flag") == REORDER


def shortfall() -> Column:
    """Return the reorder level minus the stock level, as a bigint to avoid 32-bit overflow."""
    return F.col("reorder_level").cast("bigint") - F.col("stock_level")
