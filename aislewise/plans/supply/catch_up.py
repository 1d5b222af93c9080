"""Incrementally update stored orders and lots from order updates and newly landed files.

The stored extracts are not modified. Updates are written to a change log, and records from new
files are appended with a load ID. Records become visible only once the ledger commits that load ID
for their file, so an interrupted run creates no duplicates and a resent file fully replaces its
previous version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.joins import Lookup
from aislewise.plans.supply.curation import clean_orders, is_delayed, needs_reorder
from aislewise.plans.supply.inventory import get_latest_counts, stock_counts
from aislewise.plans.supply.refresh import ORDERS_TABLE, apply_updates, current_orders
from aislewise.sinks.change_log import ChangeLog
from aislewise.sinks.lake import Lake
from aislewise.sources.feeds import INVENTORY, ORDERS, Feed
from aislewise.sources.landing import parse_feed_records, get_latest_deliveries
from aislewise.workspace import materialize, generate_unique_name

WAREHOUSE_SUMMARY_TABLE = "warehouse_summary"
STOCK_COUNTS_TABLE = "stock_counts"

_CLEANERS = {ORDERS: clean_orders, INVENTORY: stock_counts}
_LEDGER_SCHEMA = (
    "feed string, file_name string, file_id bigint, arrived_at timestamp, load string"
)


def store_extracts(raw_orders: DataFrame, raw_inventory: DataFrame, lake: Lake) -> None:
    """Publish the curated order and inventory extracts, keeping stock count times for ordering."""
    lake.publish(ORDERS_TABLE, clean_orders(raw_orders))
    lake.publish(STOCK_COUNTS_TABLE, stock_counts(raw_inventory))


def catch_up(raw_updates: DataFrame, deliveries: DataFrame, lake: Lake) -> DataFrame:
    """Ingest updates and files since the last run, then serve and return the warehouse summary."""
    spark = deliveries.sparkSession
    apply_updates(raw_updates, lake)
    _ingest_new_files(deliveries, lake)
    summary = warehouse_summary(
        read_current_orders(spark, lake), read_current_lots(spark, lake)
    )
    return lake.serve(WAREHOUSE_SUMMARY_TABLE, summary)


def read_current_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read current orders, preferring each order's latest landed file unless an update is newer."""
    table = current_orders(spark, lake)
    landed = _read_landed_records(spark, lake, ORDERS)
    arrival = F.struct("arrived_at", "file_id")
    latest_files = landed.groupBy("order_id").agg(F.max(arrival).alias("file"))
    updates = table.applied.read().select("order_id", "received_at").hint("merge")
    file_overrides = Lookup.of(
        latest_files.join(updates, "order_id", "left")
        .filter(
            F.col("received_at").isNull()
            | (F.col("received_at") <= F.col("file.arrived_at"))
        )
        .select("order_id", "file.file_id")
    )
    merged = table.read().drop("update_id", "change_kind")
    table_orders = file_overrides.join_to(merged, ["order_id"], "left_anti")
    file_orders = file_overrides.join_to(landed, ["order_id", "file_id"], "left_semi")
    return table_orders.unionByName(file_orders.select(*table_orders.columns))


def read_current_lots(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the latest stock count for each lot across the extract and the landed files."""
    extract = lake.published(spark, STOCK_COUNTS_TABLE)
    return get_latest_counts(
        extract.union(
            _read_landed_records(spark, lake, INVENTORY).select(*extract.columns)
        )
    )


def warehouse_summary(orders: DataFrame, lots: DataFrame) -> DataFrame:
    """Aggregate order and stock totals for each warehouse present in either input."""
    order_totals = orders.groupBy("warehouse").agg(
        F.count("*").alias("orders"),
        F.sum("order_qty").alias("units"),
        F.count_if(is_delayed()).alias("delayed_orders"),
    )
    stock_totals = lots.groupBy("warehouse").agg(
        F.count("*").alias("lots"),
        F.sum("stock_level").alias("stock_units"),
        F.count_if(needs_reorder()).alias("short_lots"),
    )
    return order_totals.join(stock_totals, "warehouse", "full").fillna(0)


def _ingest_new_files(deliveries: DataFrame, lake: Lake) -> None:
    """Append records from files that are missing from the ledger or newer than their entry."""
    ledger = _open_ledger(deliveries.sparkSession, lake)
    load_id = F.lit(generate_unique_name("load"))
    files = deliveries.filter(F.col("feed").isin([feed.name for feed in _CLEANERS]))
    latest = materialize(get_latest_deliveries(files))
    arrival = F.struct("arrived_at", "file_id")
    ingested = (
        ledger.look_up(latest).select(*ledger.key, arrival.alias("taken")).hint("merge")
    )
    joined = latest.join(ingested, list(ledger.key), "left")
    is_new = F.col("taken").isNull() | (arrival > F.col("taken"))
    new_files = Lookup.of(joined.filter(is_new).drop("taken"))

    def filter_new_files(df: DataFrame) -> DataFrame:
        return new_files.join_to_unique(df, ["file_id"], "left_semi")

    for feed, clean in _CLEANERS.items():
        records = clean(
            parse_feed_records(files, feed, ["arrived_at"], filter_new_files)
        )
        records.withColumn("load", load_id).write.parquet(
            _landed_path(lake, feed), mode="append"
        )
    ledger.write(new_files.table.withColumn("load", load_id))


def _read_landed_records(spark: SparkSession, lake: Lake, feed: Feed) -> DataFrame:
    committed_loads = Lookup.of(
        _open_ledger(spark, lake).read().select("file_id", "load")
    )
    records = spark.read.parquet(_landed_path(lake, feed))
    return committed_loads.join_to(records, ["file_id", "load"], "left_semi")


def _landed_path(lake: Lake, feed: Feed) -> str:
    return lake.curated(f"landed_{feed.name}")


def _open_ledger(spark: SparkSession, lake: Lake) -> ChangeLog:
    return ChangeLog(
        spark, lake.curated("landed_files"), _LEDGER_SCHEMA, ["file_name", "feed"]
    )
