"""Run Python functions on executors over Arrow batches, deserializing a few rows at a time."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import aislewise
from aislewise.llm.columns import text_or_empty, with_struct_fields
from aislewise.session import get_shuffle_partitions
from aislewise.workspace import get_qualified_uri, generate_unique_path, write_file

_ROW_BATCH_SIZE = 64

_ship_lock = threading.Lock()
_shipped_contexts = WeakSet()


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to binary for Python, since Spark strings may contain invalid UTF-8."""
    return text_or_empty(column).cast("binary")


def decode(data: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return data.decode(errors="replace")


def map_texts(
    documents: DataFrame, compute: Callable[[list[str]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` using a batch function that returns one tuple per text.

    Only the text column is sent to Python. Nulls are passed as empty strings.
    """
    _ship_package(documents.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(struct_type))

    @F.arrow_udf(struct_type)
    def compute_udf(texts: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(texts), _ROW_BATCH_SIZE):
            results += compute(
                list(map(decode, texts.slice(start, _ROW_BATCH_SIZE).to_pylist()))
            )
        return pa.array(results, arrow_type)

    return with_struct_fields(documents, compute_udf(text_bytes()))


def map_rows(
    rows: DataFrame,
    compute: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Stream each partition through a function that consumes and yields row tuples."""
    _ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(compute(_iter_rows(batches)))
        while chunk := list(islice(results, rows_per_batch)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key_columns: Sequence[str],
    group_index: Column,
    compute: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply a function to each group's key and non-key columns. Group sizes must be bounded.

    Unlike ``applyInArrow``, this sends many groups per batch, which is efficient when most are
    small. Groups are partitioned round-robin by ``group_index``, which must be a function of the
    key, so consecutive groups go to different tasks.
    """
    n_keys = len(key_columns)

    def process_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group_rows in groupby(sorted_rows, lambda row: row[:n_keys]):
            yield from compute(key, [row[n_keys:] for row in group_rows])

    reordered = rows.select(
        *key_columns, *(name for name in rows.columns if name not in key_columns)
    )
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = reordered.repartitionById(
        n_partitions, F.pmod(group_index, n_partitions).cast("int")
    )
    return map_rows(
        partitioned.sortWithinPartitions(*key_columns), process_groups, schema
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            columns = batch.slice(start, _ROW_BATCH_SIZE).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package via shared storage so executors can import it without installing."""
    package_dir = Path(aislewise.__file__).parent
    with _ship_lock:
        # A package imported from an archive was already distributed with ``--py-files``.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        archive_uri = get_qualified_uri(
            spark, f"{generate_unique_path(spark, 'library')}.zip"
        )
        write_file(spark, archive_uri, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_uri)
        _shipped_contexts.add(spark.sparkContext)
