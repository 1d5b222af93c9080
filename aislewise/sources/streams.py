"""Subscribe to a message broker, stream from a directory, or replay a stored table as a stream."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.sources.tables import (
    TABLE_SCHEMAS,
    load_table,
    rows_per_file,
    table_path,
)
from aislewise.workspace import scratch_folder

REPLAY_BATCHES = 3

_MICROSECOND = timedelta(microseconds=1)

# Alternative names that connectors use for each message column.
_CONNECTOR_COLUMN_ALIASES = {
    "sequence_number": ("sequenceNumber", "offset"),
    "partition_id": ("partition",),
    "enqueued_time": ("enqueuedTime", "timestamp"),
    "publisher": ("key",),
    "body": ("value",),
}


def subscribe(
    spark: SparkSession, source: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream messages from any installed connector, such as ``kafka``, or a ``parquet`` directory.

    ``options`` are passed to the connector unchanged.
    """
    reader = spark.readStream.format(source).options(**options)
    if source == "parquet":
        reader = reader.schema(TABLE_SCHEMAS["cart_events"])
    return normalize_messages(reader.load())


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Map connector rows to the ``cart_events`` schema; missing metadata columns are null."""
    columns = []
    for field in StructType.fromDDL(TABLE_SCHEMAS["cart_events"]):
        candidates = (field.name, *_CONNECTOR_COLUMN_ALIASES[field.name])
        matches = [name for name in candidates if name in messages.columns]
        if not matches and field.name == "body":
            raise ValueError(
                f"None of the columns {messages.columns} is a message body"
            )
        columns.append(
            (F.col(matches[0]) if matches else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
        )
    return messages.select(*columns)


@dataclass(frozen=True)
class Inbox:
    """A directory that a producer appends Parquet files to and a streaming job reads from."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def deliver(self, rows: DataFrame, batches: int = 1) -> None:
        """Append rows as enough files for ``batches`` micro-batches to each read in parallel."""
        writer = rows.write.option("maxRecordsPerFile", rows_per_file(rows, batches))
        writer.parquet(self.path, mode="append")

    def stream(self, batches: int | None = None) -> DataFrame:
        """Stream the directory, optionally splitting its current files into ``batches`` batches."""
        reader = self.spark.readStream.schema(self.schema)
        if batches:
            files = self.spark.read.schema(self.schema).parquet(self.path).inputFiles()
            reader = reader.option(
                "maxFilesPerTrigger", max(1, math.ceil(len(files) / batches))
            )
        return reader.parquet(self.path)


@contextmanager
def temporary_inbox(rows: DataFrame) -> Iterator[Inbox]:
    """Yield an empty temporary inbox with the schema of ``rows``."""
    with scratch_folder(rows.sparkSession, "inbox") as temp_dir:
        yield Inbox(rows.sparkSession, temp_dir, rows.schema)


@contextmanager
def replay(
    spark: SparkSession, data_dir: str, table: str, batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Replay a whole raw table as a stream of micro-batches, to backfill a streaming job.

    A micro-batch consists of whole files, so the table is copied only if it has too few files.
    """
    df = load_table(spark, data_dir, table)
    if len(df.inputFiles()) > batches:
        yield Inbox(spark, table_path(data_dir, table), df.schema).stream(batches)
        return
    with temporary_inbox(df) as inbox:
        inbox.deliver(df, batches)
        yield inbox.stream(batches)


def split_by_time(
    rows: DataFrame, time_col: str, num_periods: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a table into equal consecutive periods, for jobs that need event time to advance."""
    seconds = F.unix_seconds(time_col)
    min_ts, max_ts = rows.select(F.min(seconds), F.max(seconds)).first()
    if min_ts is None:
        return [rows]
    duration = (max_ts - min_ts) // num_periods + 1
    bounds = [
        F.timestamp_seconds(F.lit(min_ts + i * duration))
        for i in range(num_periods + 1)
    ]
    return [
        rows.filter((F.col(time_col) >= start) & (F.col(time_col) < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def split_last_period(
    rows: DataFrame, time_col: str, period: timedelta
) -> list[DataFrame]:
    """Split a table into the rows more than ``period`` older than its latest row, and the rest."""
    max_ts = rows.select(F.unix_micros(F.max(time_col))).first()[0]
    is_older = F.col(time_col) < F.timestamp_micros(
        F.lit((max_ts or 0) - period // _MICROSECOND)
    )
    return [rows.filter(is_older), rows.filter(~is_older)]
