"""Idempotent writes for Parquet datasets."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.operators.frames import literal_frame
from aislewise.workspace import path_exists

BATCH_COLUMN = "batch_id"


def read_dataset(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if the path does not exist."""
    if not path_exists(spark, path):
        return literal_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def replace_dataset(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a dataset and read it back, so that downstream steps do not recompute it."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition. A replayed batch overwrites that partition."""
    df.write.parquet(f"{path}/{BATCH_COLUMN}={batch_id}", mode="overwrite")


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect a partition column's distinct values: one per partition, regardless of row count."""
    return [value for (value,) in df.select(column).distinct().collect()]


def replace_partitions(
    df: DataFrame, path: str, column: str, losing_rows: Collection = ()
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    ``losing_rows`` lists the partitions from which rows are being deleted. Those with no remaining
    rows in ``df`` are truncated.

    ``df`` may be derived from the target dataset: Spark writes to a staging directory and swaps in
    the partitions only after every task has succeeded. The swap is not atomic across partitions,
    so a reader can briefly see a mix of old and new ones.
    """
    to_truncate = set(losing_rows)
    if to_truncate:
        to_truncate -= set(
            get_partition_values(df.filter(F.col(column).isin(*to_truncate)), column)
        )
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=column)
    for value in to_truncate:
        empty_df = literal_frame(df.sparkSession, [], df.drop(column).schema)
        empty_df.write.parquet(f"{path}/{column}={value}", mode="overwrite")
