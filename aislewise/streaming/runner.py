"""Shared helpers for starting streaming queries and processing micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aislewise.sinks.datasets import read_dataset, replace_dataset
from aislewise.workspace import path_exists

BatchHandler = Callable[[DataFrame, int], None]


def checkpointed_writer(
    stream_df: DataFrame,
    output_mode: str,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> DataStreamWriter:
    """Build a writer that triggers at an interval (e.g. ``1 minute``), or ``availableNow`` if unset."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    stream_df: DataFrame,
    output_mode: str,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its batch ID."""
    return (
        checkpointed_writer(stream_df, output_mode, checkpoint_dir, trigger_interval)
        .foreachBatch(handler)
        .start()
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def apply_batch_update(
    spark: SparkSession,
    state_dir: str,
    schema: str,
    batch_id: int,
    update_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``update_fn`` to the previous batch's state in ``state_dir`` and save the result.

    Writes alternate between two snapshots, so a replayed batch still reads its original state.
    """
    previous_path, current_path = (
        f"{state_dir}/{version % 2}" for version in (batch_id - 1, batch_id)
    )
    return replace_dataset(
        update_fn(read_dataset(spark, previous_path, schema)), current_path
    )


def add_to_totals(
    deltas_df: DataFrame, group_cols: Sequence[str], state_dir: str, batch_id: int
) -> DataFrame:
    """Add a batch's non-key columns (all bigint) to the per-group running totals in ``state_dir``."""
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas_df.columns if name not in group_cols
    ]

    def add_batch(totals_df: DataFrame) -> DataFrame:
        return totals_df.unionByName(deltas_df).groupBy(*group_cols).agg(*sum_exprs)

    return apply_batch_update(
        deltas_df.sparkSession, state_dir, deltas_df.schema.toDDL(), batch_id, add_batch
    )


def write_ahead(df: DataFrame, checkpoint_dir: str, batch_id: int) -> DataFrame:
    """Stage a batch's output before it overwrites its own input, and return the staged copy.

    A crash during the overwrite can leave the input incomplete, so a replay must not reread it.
    """
    spark = df.sparkSession
    staging_dir = f"{checkpoint_dir}/pending"
    pending_df = df.withColumn("pending_batch", F.lit(batch_id).cast("bigint"))
    commit_markers = (
        f"{staging_dir}/pending_batch={batch_id}",
        f"{staging_dir}/_SUCCESS",
    )
    if not all(path_exists(spark, marker) for marker in commit_markers):
        replace_dataset(pending_df, staging_dir, "pending_batch")
    return read_dataset(spark, staging_dir, pending_df.schema).select(*df.columns)
