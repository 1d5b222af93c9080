"""Data quality checks for defects that curation drops, masks or passes through."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import sum_where
from aislewise.functions.fingerprints import row_fingerprint
from aislewise.functions.parsing import parse_date, parse_int, parse_number
from aislewise.functions.scores import threshold_flag
from aislewise.operators.cleaning import CleaningRules
from aislewise.operators.joins import Lookup
from aislewise.plans.supply.curation import (
    DELAYED,
    INVENTORY_RULES,
    LATE_AFTER_DAYS,
    ON_TIME,
    ORDER_RULES,
)
from aislewise.sinks.datasets import replace_dataset
from aislewise.sinks.lake import Lake
from aislewise.sources.feeds import INVENTORY, ORDERS, Feed
from aislewise.workspace import materialize


class ReconciliationError(RuntimeError):
    """Raised when a feed's valid and rejected row counts do not sum to its input row count."""


def quarantine_rejects(
    raw_orders: DataFrame, raw_inventory: DataFrame, lake: Lake
) -> DataFrame:
    """Quarantine each feed's rejected rows in full; return their identifiers and missing columns.

    Raises:
        ReconciliationError: If row counts do not reconcile, e.g. when a feed changes mid-run.
    """
    order_rejects = _quarantine(raw_orders, ORDERS, ORDER_RULES, lake)
    return order_rejects.unionByName(
        _quarantine(raw_inventory, INVENTORY, INVENTORY_RULES, lake)
    )


def count_feed_defects(raw_orders: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """Count the raw rows that fail each data quality check, per feed."""
    order_date = parse_date(F.col("order_date"))
    delivery_date = parse_date(F.col("delivery_date"))
    stock_level = parse_int(F.col("stock_level"))
    order_checks = {
        "missing_key": ORDER_RULES.lacks_required(),
        "bad_qty": parse_int(F.col("order_qty")).isNull(),
        "bad_days": parse_int(F.col("delivery_time_days")).isNull(),
        "bad_date": order_date.isNull() | delivery_date.isNull(),
        "delivered_before_ordered": delivery_date < order_date,
    }
    inventory_checks = {
        "missing_key": INVENTORY_RULES.lacks_required(),
        "bad_stock": stock_level.isNull(),
        "bad_cost": parse_number(F.col("transport_cost")).isNull(),
        "bad_date": parse_date(F.col("last_updated")).isNull(),
        "negative_stock": stock_level < 0,
    }
    return _count_failures(raw_orders, ORDERS, order_checks).unionByName(
        _count_failures(raw_inventory, INVENTORY, inventory_checks)
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate cleaned orders, counting ``copies`` per row and distinct ``versions`` per ID."""
    deduped = materialize(
        orders.groupBy(*orders.columns).agg(F.count("*").alias("copies"))
    )
    # Conflicts are rare, so joining only those IDs usually avoids a second shuffle of the orders.
    version_counts = deduped.groupBy("order_id").agg(F.count("*").alias("versions"))
    flagged = Lookup.of(version_counts.filter("versions > 1")).join_to(
        deduped, ["order_id"]
    )
    return flagged.fillna({"versions": 1})


def check_status_consistency(
    orders: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count orders by reported status, delay flag and the status derived from their dates."""
    delivery_days = F.datediff("delivery_date", "order_date")
    date_status = (
        F.when(delivery_days.isNull(), "Unknown")
        .when(delivery_days < 0, "Impossible")
        .otherwise(threshold_flag(delivery_days, late_after_days, DELAYED, ON_TIME))
    )
    counts = orders.groupBy(
        "status", "delivery_status", date_status.alias("date_status")
    ).agg(F.count("*").alias("orders"))
    # After aggregation, each status partition has at most eight rows.
    status_total = F.sum("orders").over(Window.partitionBy("status"))
    return counts.withColumn("share", F.col("orders") / status_total)


def _quarantine(
    df: DataFrame, feed: Feed, rules: CleaningRules, lake: Lake
) -> DataFrame:
    rejects = replace_dataset(rules.rejects(df), lake.quarantine(feed.name))
    num_valid = rules.clean(df).count()
    num_rejected = rejects.count()
    num_input = df.count()
    if num_valid + num_rejected != num_input:
        raise ReconciliationError(
            f"{feed.name}: {num_valid} rows kept and {num_rejected} rejected, but {num_input} received"
        )
    return rejects.select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.columns[0]).alias("record_id"),
        "warehouse",
        "product",
        "missing_columns",
    )


def _count_failures(
    df: DataFrame, feed: Feed, checks: Mapping[str, Column]
) -> DataFrame:
    """Count failures per check and duplicate rows, shuffling only fingerprints to deduplicate.

    This takes two scans, with failures summed map-side. A single scan would require each task to
    hold a count and the check results for every distinct row.
    """
    fingerprints = df.select(row_fingerprint(feed.columns).alias("row")).distinct()
    totals = df.select(
        F.count("*").alias("total_rows"),
        *(
            sum_where(is_invalid, F.lit(1)).alias(name)
            for name, is_invalid in checks.items()
        ),
    ).withColumn(
        "repeated_row", F.col("total_rows") - fingerprints.select(F.count("*")).scalar()
    )
    return totals.unpivot("total_rows", None, "check_name", "failing_rows").select(
        F.lit(feed.name).alias("feed"), "check_name", "failing_rows", "total_rows"
    )
