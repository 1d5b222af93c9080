"""Append cart deliveries per micro-batch, and compact them into a date-partitioned archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aislewise.functions.dates import utc_date
from aislewise.operators.joins import Lookup
from aislewise.operators.versions import first_per_key
from aislewise.plans.cart.events import MESSAGE_KEYS, parse_events
from aislewise.sinks.datasets import (
    BATCH_COLUMN,
    get_partition_values,
    read_dataset,
    replace_partitions,
    write_batch,
)
from aislewise.sinks.lake import Lake
from aislewise.streaming.runner import for_each_batch, write_ahead
from aislewise.workspace import list_dir, materialize, path_exists, write_file

APPENDED_DELIVERIES = "cart_deliveries"
ARCHIVE = "cart_archive"

_MESSAGE = ["partition_id", "sequence_number"]
_ARRIVAL = ("arrived_at", "delivery_id")
_DAY = "event_date"
_SCHEMA = (
    f"partition_id bigint, sequence_number bigint, {_DAY} date, enqueued_time timestamp, "
    "arrived_at timestamp, delivery_id bigint, publisher string, "
) + ", ".join(f"{key} string" for key in MESSAGE_KEYS)


def start_appending(
    deliveries: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Parse deliveries and append each micro-batch to the processed zone."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, lake.processed(APPENDED_DELIVERIES), batch_id)

    events = parse_events(deliveries).withColumn(_DAY, utc_date(F.col("enqueued_time")))
    return for_each_batch(
        events, "append", append_batch, lake.checkpoint(APPENDED_DELIVERIES), every
    )


def compact_archive(spark: SparkSession, lake: Lake) -> None:
    """Merge the batches appended since the last compaction into the archive's date partitions.

    Messages are deduplicated, keeping the first delivery. A journal records ``begun`` and ``done``
    markers keyed by last batch ID, so an interrupted compaction finishes before the next starts.
    """
    journal_dir = lake.checkpoint(ARCHIVE)
    source_dir = lake.processed(APPENDED_DELIVERIES)
    started_ids = _list_partition_values(spark, journal_dir, "begun")
    committed_id = max(_list_partition_values(spark, journal_dir, "done"), default=-1)
    ready_ids = (
        batch_id
        for batch_id in _list_partition_values(spark, source_dir, BATCH_COLUMN)
        if batch_id > committed_id
        and path_exists(spark, f"{source_dir}/{BATCH_COLUMN}={batch_id}/_SUCCESS")
    )
    for end_id in sorted(
        i
        for i in {*started_ids, max(ready_ids, default=committed_id)}
        if i > committed_id
    ):
        if end_id not in started_ids:
            write_file(spark, f"{journal_dir}/begun={end_id}", b"")
        paths = (
            f"{source_dir}/{BATCH_COLUMN}={i}"
            for i in range(committed_id + 1, end_id + 1)
        )
        _merge_into_archive(spark.read.schema(_SCHEMA).parquet(*paths), lake, end_id)
        write_file(spark, f"{journal_dir}/done={end_id}", b"")
        committed_id = end_id


def read_archive(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the messages that have been compacted so far."""
    return _read_stored_messages(spark, lake).drop("delivery_id")


def _merge_into_archive(deliveries: DataFrame, lake: Lake, last_batch_id: int) -> None:
    """Upsert each message's earliest delivery, rewriting only the affected date partitions."""
    archive = _read_stored_messages(deliveries.sparkSession, lake)
    arrival = F.struct(*_ARRIVAL)
    incoming = materialize(first_per_key(deliveries, _MESSAGE, _ARRIVAL))
    stored_keys = archive.select(
        *_MESSAGE, arrival.alias("held"), F.col(_DAY).alias("held_day")
    )
    existing = Lookup.of(incoming.select(*_MESSAGE)).join_to_unique(
        stored_keys, _MESSAGE, "left_semi"
    )
    joined = incoming.join(existing.hint("merge"), _MESSAGE, "left")
    upserts = materialize(
        joined.filter(F.col("held").isNull() | (arrival < F.col("held")))
    )
    affected_days = upserts.select(
        F.explode(F.array(_DAY, "held_day")).alias(_DAY)
    ).dropna()
    days = get_partition_values(affected_days, _DAY)
    superseded = Lookup.of(upserts.dropna(subset="held_day").select(*_MESSAGE))
    unchanged = superseded.join_to_unique(
        archive.filter(F.col(_DAY).isin(days)), _MESSAGE, "left_anti"
    )
    merged = unchanged.unionByName(upserts.drop("held", "held_day")).orderBy(
        _DAY, *_MESSAGE
    )
    staged = write_ahead(merged, lake.checkpoint(ARCHIVE), last_batch_id)
    replace_partitions(staged, lake.curated(ARCHIVE), _DAY, days)


def _read_stored_messages(spark: SparkSession, lake: Lake) -> DataFrame:
    archive = read_dataset(spark, lake.curated(ARCHIVE), _SCHEMA)
    return archive.select(StructType.fromDDL(_SCHEMA).names)


def _list_partition_values(spark: SparkSession, folder: str, name: str) -> set[int]:
    """Return the integer values of the directory entries named ``NAME=NUMBER``."""
    entries = (entry.partition("=") for entry in list_dir(spark, folder))
    return {int(value) for prefix, _, value in entries if prefix == name}
