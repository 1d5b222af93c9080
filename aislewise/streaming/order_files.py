"""Curate order files incrementally as they land, avoiding a full reload.

Each micro-batch adds one partition to the curated dataset and one to a ledger of loaded files. When
a file is redelivered, the ledger identifies the earlier partition that holds the superseded rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators.joins import Lookup
from aislewise.plans.supply.curation import CURATED_ORDERS_SCHEMA, clean_orders
from aislewise.sinks.datasets import (
    BATCH_COLUMN,
    get_partition_values,
    read_dataset,
    replace_partitions,
    write_batch,
)
from aislewise.sinks.lake import Lake
from aislewise.sources.feeds import ORDERS
from aislewise.sources.landing import (
    parse_feed_records,
    get_latest_deliveries,
    build_delivery_filter,
)
from aislewise.streaming.runner import for_each_batch, write_ahead
from aislewise.workspace import materialize

DELIVERED_ORDERS = "delivered_orders"
LOADED_FILES = "delivered_order_files"

_LEDGER_SCHEMA = f"file_id bigint, feed string, file_name string, arrived_at timestamp, {BATCH_COLUMN} bigint"


def start_order_file_curation(
    deliveries: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain a curated dataset of the orders from the latest delivery of each file name."""

    def load_batch(files: DataFrame, batch_id: int) -> None:
        files_to_load = materialize(_find_files_to_load(files, lake, batch_id))
        orders = clean_orders(
            parse_feed_records(
                files, ORDERS, select=build_delivery_filter(files, files_to_load)
            )
        )
        write_batch(orders, lake.curated(DELIVERED_ORDERS), batch_id)
        _delete_superseded_orders(
            files_to_load.select("replaces.*").dropna(), lake, batch_id
        )
        write_batch(
            files_to_load.drop("replaces"), lake.curated(LOADED_FILES), batch_id
        )

    order_files = deliveries.filter(F.col("feed") == ORDERS.name)
    return for_each_batch(
        order_files, "append", load_batch, lake.checkpoint(DELIVERED_ORDERS), every
    )


def read_delivered_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the curated orders loaded so far, each with its source ``file_id``."""
    return _read_stored_orders(spark, lake).drop(BATCH_COLUMN)


def _find_files_to_load(files: DataFrame, lake: Lake, batch_id: int) -> DataFrame:
    """Return the deliveries to load, each with the loaded delivery it ``replaces``, if any."""
    ledger = read_dataset(
        files.sparkSession, lake.curated(LOADED_FILES), _LEDGER_SCHEMA
    )
    # A replayed batch must ignore the ledger entries written by its own earlier attempt.
    loaded_files = get_latest_deliveries(
        ledger.filter(F.col(BATCH_COLUMN) < batch_id)
    ).select(
        "file_name", F.struct("arrived_at", "file_id", BATCH_COLUMN).alias("replaces")
    )
    is_newer = F.struct("arrived_at", "file_id") > F.col("replaces").dropFields(
        BATCH_COLUMN
    )
    return (
        get_latest_deliveries(files)
        .join(loaded_files, "file_name", "left")
        .filter(F.col("replaces").isNull() | is_newer)
    )


def _delete_superseded_orders(superseded: DataFrame, lake: Lake, batch_id: int) -> None:
    partitions = get_partition_values(superseded, BATCH_COLUMN)
    if not partitions:
        return
    existing = _read_stored_orders(superseded.sparkSession, lake).filter(
        F.col(BATCH_COLUMN).isin(partitions)
    )
    remaining = Lookup.of(superseded.select("file_id")).join_to(
        existing, ["file_id"], "left_anti"
    )
    staged = write_ahead(remaining, lake.checkpoint(DELIVERED_ORDERS), batch_id)
    replace_partitions(staged, lake.curated(DELIVERED_ORDERS), BATCH_COLUMN, partitions)


def _read_stored_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = f"file_id bigint, {CURATED_ORDERS_SCHEMA}, {BATCH_COLUMN} bigint"
    return read_dataset(spark, lake.curated(DELIVERED_ORDERS), schema)
