"""CSV feeds whose files share the same header. See ``landing`` for files with varying headers."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aislewise.functions.quoting import quote_identifier
from aislewise.sources.tables import rows_per_file
from aislewise.workspace import scratch_folder

# Quotes are escaped by doubling. A mismatched header fails the read instead of misaligning columns.
_DEFAULT_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false"}

# Together these preserve leading/trailing whitespace, line breaks and null versus empty string.
_LOSSLESS_WRITE_OPTIONS = {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LOSSLESS_READ_OPTIONS = {"lineSep": "\n", "multiLine": "true", "nullValue": "\0null\0"}


@dataclass(frozen=True)
class CsvSource:
    """A CSV file, directory or glob on any file system, with additional Spark reader options."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        infer_types: bool = False,
        as_text: Sequence[str] = (),
    ) -> DataFrame:
        """Read the header's columns as strings, or infer their types at the cost of an extra scan.

        Schema inference treats values such as ``4d`` as numeric if the rest of the column allows
        it. Columns whose lowercase names are in ``as_text`` stay strings for stricter parsing later.
        """
        reader = spark.read.options(
            **{**_DEFAULT_OPTIONS, "inferSchema": infer_types, **self.options}
        )
        df = reader.csv(self.path)
        if not (infer_types and as_text):
            return df
        fields = [
            (
                StructField(column.name, StringType())
                if _normalize_header(column.name) in as_text
                else column
            )
            for column in df.schema
        ]
        return reader.schema(StructType(fields)).csv(self.path)


def select_by_header(
    rows: DataFrame, columns: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select columns by lowercase name, ignoring case and surrounding spaces in the header."""
    headers = {_normalize_header(name): name for name in reversed(rows.columns)}
    if missing := [name for name in columns if name not in headers]:
        raise ValueError(f"The header {rows.columns} lacks the columns {missing}")
    present = [name for name in (*optional, *columns) if name in headers]
    return rows.select(
        *(F.col(quote_identifier(headers[name])).alias(name) for name in present)
    )


def export_csv(rows: DataFrame, path: str) -> CsvSource:
    """Write a DataFrame as a new CSV feed whose string values round-trip losslessly."""
    # Limit rows per file because multiline CSV files are not splittable.
    max_records = rows_per_file(rows)
    rows.write.options(
        **_DEFAULT_OPTIONS, **_LOSSLESS_WRITE_OPTIONS, maxRecordsPerFile=max_records
    ).csv(path)
    return CsvSource(path, _LOSSLESS_READ_OPTIONS)


@contextmanager
def as_csv_feed(rows: DataFrame) -> Iterator[CsvSource]:
    """Yield a stored table as a temporary CSV feed, for backfilling a load job."""
    with scratch_folder(rows.sparkSession, "feed") as scratch_dir:
        yield export_csv(rows, f"{scratch_dir}/csv")


def _normalize_header(name: str) -> str:
    return name.strip(" ").lower()
