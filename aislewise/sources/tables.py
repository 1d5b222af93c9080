"""Load raw tables from a data directory, each a Parquet file or dataset named ``NAME.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.feeds import INVENTORY, ORDERS, SURVEY, Feed

# Several files per core let Spark pack them into tasks of equal size.
_FILES_PER_CORE = 4
_MIN_ROWS_PER_FILE = 20_000


def _string_columns_ddl(feed: Feed) -> str:
    return ", ".join(f"{name} string" for name in feed.columns)


_SURVEY_SCHEMA = (
    f"response_id bigint, submitted_at timestamp, {_string_columns_ddl(SURVEY)}"
)
_MESSAGE_SCHEMA = (
    "sequence_number bigint, partition_id bigint, enqueued_time timestamp, "
    "publisher string, body binary"
)

TABLE_SCHEMAS = {
    "supply_orders_raw": _string_columns_ddl(ORDERS),
    "supply_order_updates": f"update_id bigint, received_at timestamp, {_string_columns_ddl(ORDERS)}",
    "inventory_raw": _string_columns_ddl(INVENTORY),
    "survey_responses": _SURVEY_SCHEMA,
    "survey_next_wave": _SURVEY_SCHEMA,
    "cart_events": _MESSAGE_SCHEMA,
    "cart_deliveries": f"delivery_id bigint, arrived_at timestamp, {_MESSAGE_SCHEMA}",
    "landing_files": (
        "file_id bigint, feed string, file_name string, arrived_at timestamp, content string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def rows_per_file(df: DataFrame, num_batches: int = 1) -> int:
    """Compute the rows per file so that each of ``num_batches`` batches can use all cores."""
    per_batch = df.count() / num_batches
    per_core = per_batch / df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        min(per_batch, max(per_core / _FILES_PER_CORE, _MIN_ROWS_PER_FILE))
    )
