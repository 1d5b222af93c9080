"""Load the supply-chain feeds from CSV into the curated zone and the serving tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.plans.supply.curation import (
    LATE_AFTER_DAYS,
    clean_inventory,
    clean_orders,
)
from aislewise.plans.supply.updates import APPLIED_UPDATES, OrderTable
from aislewise.sinks.lake import Lake
from aislewise.sources.csv_files import CsvSource, select_by_header
from aislewise.sources.feeds import INVENTORY, ORDERS

ORDERS_TABLE = "supply_chain"
INVENTORY_TABLE = "inventory"


def load_orders(
    spark: SparkSession,
    feed: CsvSource,
    lake: Lake,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Overwrite the curated and serving orders from a full extract and return the result."""
    raw_orders = select_by_header(feed.read(spark), ORDERS.columns)
    return lake.publish(ORDERS_TABLE, clean_orders(raw_orders, late_after_days))


def load_inventory(spark: SparkSession, feed: CsvSource, lake: Lake) -> DataFrame:
    """Overwrite the curated and serving inventory from a full extract and return the result."""
    raw_inventory = select_by_header(feed.read(spark), INVENTORY.columns)
    return lake.publish(INVENTORY_TABLE, clean_inventory(raw_inventory))


def refresh_supply_chain(
    spark: SparkSession, order_feed: CsvSource, inventory_feed: CsvSource, lake: Lake
) -> None:
    """Load both feeds. Each step is idempotent and can be retried independently."""
    load_orders(spark, order_feed, lake)
    load_inventory(spark, inventory_feed, lake)


def current_orders(spark: SparkSession, lake: Lake) -> OrderTable:
    """Return the latest published order extract with all merged updates applied."""
    return OrderTable(
        lake.published(spark, ORDERS_TABLE), lake.curated(APPLIED_UPDATES)
    )


def apply_updates(raw_updates: DataFrame, lake: Lake) -> None:
    """Clean raw updates and upsert them into the current orders."""
    current_orders(raw_updates.sparkSession, lake).merge(clean_orders(raw_updates))


def compute_stored_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count rows and sum units per dataset, store and flag to reconcile the lake and database."""
    totals = []
    for dataset, flag_col, units_col in (
        (ORDERS_TABLE, "delivery_status", "order_qty"),
        (INVENTORY_TABLE, "reorder_flag", "stock_level"),
    ):
        stores = {
            "curated": lake.published(spark, dataset),
            "serving": lake.serving.read(dataset, split_by=units_col),
        }
        # Add labels last so Spark can reuse the aggregation when both stores read the same files.
        totals += [
            df.groupBy(F.col(flag_col).alias("flag"))
            .agg(F.count("*").alias("row_count"), F.sum(units_col).alias("units"))
            .select(F.lit(dataset).alias("dataset"), F.lit(store).alias("store"), "*")
            for store, df in stores.items()
        ]
    return reduce(DataFrame.unionByName, totals)
