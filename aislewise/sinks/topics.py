"""Send messages in bulk, in parallel across executors."""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The lower 33 bits of ``monotonically_increasing_id`` hold the row number within a partition.
_TASK_ROW_MASK = 2**33 - 1


def send_messages(messages: DataFrame, sink: str, options: Mapping[str, str]) -> None:
    """Append rows with a binary ``body`` to any Spark sink, such as ``kafka`` or ``parquet``."""
    format_for_sink(messages, sink).write.format(sink).options(**options).mode(
        "append"
    ).save()


def format_for_sink(messages: DataFrame, sink: str) -> DataFrame:
    """Convert messages to the schema that the sink expects."""
    if sink == "kafka":
        return messages.select(F.col("body").alias("value"))
    return (
        messages.withColumns(_broker_metadata_columns())
        if sink == "parquet"
        else messages
    )


def _broker_metadata_columns() -> dict[str, Column]:
    """Simulate broker metadata: one partition per task per send, with gapless sequence numbers."""
    base_partition_id = F.lit(secrets.randbits(62)).cast("bigint")
    return {
        "partition_id": base_partition_id + F.spark_partition_id(),
        "sequence_number": F.monotonically_increasing_id().bitwiseAND(_TASK_ROW_MASK),
        "enqueued_time": F.current_timestamp(),
    }
