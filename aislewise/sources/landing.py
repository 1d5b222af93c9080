"""Read the landing zone: one row per delivered CSV file, each with its own header.

A deliveries table has the columns ``file_id, feed, file_name, arrived_at, content``. Headers are
parsed once per file, before its lines are exploded, so reading the records needs neither a window
nor a join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions import csv_lines
from aislewise.functions.text import fold_label
from aislewise.operators.joins import Lookup
from aislewise.operators.versions import last_per_key
from aislewise.sources.feeds import Feed

FileFilter = Callable[[DataFrame], DataFrame]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# A file is read as a single value, which caps it at 2 GB: 16 input splits of the default size.
_SPLITS_IN_LARGEST_FILE = 16
_LINES_PER_CHUNK = 1_000


def read_landing_folder(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read the deliveries from a directory laid out as ``FEED/DELIVERY/FILE_NAME``.

    ``DELIVERY`` is an arbitrary name, such as the upload time. It allows a file to be redelivered
    under the same name without overwriting earlier versions.
    """
    reader = spark.readStream if streaming else spark.read
    files = reader.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    path_parts = F.split("path", "/")
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.element_at(path_parts, -3).alias("feed"),
        F.element_at(path_parts, -1).alias("file_name"),
        F.col("modificationTime").alias("arrived_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def get_latest_deliveries(files: DataFrame) -> DataFrame:
    """Return the latest delivery for each feed and file name, without its content."""
    return last_per_key(
        files.drop("content"), ["feed", "file_name"], ["arrived_at", "file_id"]
    )


def build_delivery_filter(files: DataFrame, selected_files: DataFrame) -> FileFilter:
    """Build a filter that keeps the files whose IDs are in ``selected_files``.

    It anti-joins against the excluded files, as there are usually far fewer of them. File content
    is not shuffled as long as the excluded IDs fit in memory.
    """
    excluded_ids = Lookup.of(
        files.select("file_id").subtract(selected_files.select("file_id"))
    )
    return lambda deliveries: excluded_ids.join_to_unique(
        deliveries, ["file_id"], "left_anti"
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` as an array, and its trimmed, lowercased column ``names``.

    Both are null for a file without a header.
    """
    return (
        files.withColumn("header", csv_lines.header_line(F.col("content")))
        .withColumn("header", csv_lines.split_fields(F.col("header")))
        .withColumn("names", F.transform("header", fold_label))
    )


def explode_record_lines(
    files: DataFrame,
    keep_cols: Sequence[Column | str] = (),
    select: FileFilter | None = None,
) -> DataFrame:
    """Return one row per record: ``file_id``, the per-file ``keep_cols``, ``line_no`` and ``line``.

    ``files`` should be a plain scan, so its input splits can be counted without triggering a job.
    Pass any join that filters the files as ``select``.
    """
    content = F.col("content")
    header_line = csv_lines.header_line_number(content).alias("_header_line")
    per_file = (select(files) if select else files).select(
        "file_id", *keep_cols, header_line, content
    )
    file_cols = per_file.columns[:-2]
    indexed_lines = F.posexplode(csv_lines.split_lines(content)).alias("_index", "line")
    records = (
        per_file.select(*file_cols, "_header_line", indexed_lines)
        .filter(
            (F.col("_index") >= F.col("_header_line"))
            & ~csv_lines.is_blank(F.col("line"))
        )
        .select(*file_cols, (F.col("_index") + 1).alias("line_no"), "line")
    )
    return _repartition_large_files(records, files.rdd.getNumPartitions())


def parse_feed_records(
    files: DataFrame,
    feed: Feed,
    keep_cols: Sequence[str] = (),
    select: FileFilter | None = None,
) -> DataFrame:
    """Parse a feed's records using each file's own header, keeping their ``file_id``.

    Each column maps to the first matching header name; other fields are dropped. Empty fields,
    missing columns and fields beyond the end of a short record are null. Values are not trimmed.
    """
    positions = F.array(*(F.array_position("names", name) for name in feed.columns))
    feed_files = with_header(files.filter(F.col("feed") == feed.name))
    lines = explode_record_lines(
        feed_files,
        [*keep_cols, positions.cast("array<int>").alias("_positions")],
        select,
    )
    value_cols = (
        F.nullif(F.get("_fields", F.col("_positions")[i] - 1), F.lit("")).alias(name)
        for i, name in enumerate(feed.columns)
    )
    parsed = lines.withColumn("_fields", csv_lines.split_fields(F.col("line")))
    return parsed.select("file_id", *keep_cols, *value_cols)


def _repartition_large_files(records: DataFrame, num_splits: int) -> DataFrame:
    """Repartition lines to avoid skew, unless the input per core reaches the maximum file size."""
    num_cores = records.sparkSession.sparkContext.defaultParallelism
    if num_splits >= _SPLITS_IN_LARGEST_FILE * num_cores:
        return records
    chunk_id = F.floor(F.col("line_no") / _LINES_PER_CHUNK)
    return records.repartition(max(num_splits, num_cores), "file_id", chunk_id)
