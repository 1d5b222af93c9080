"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ID = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a text or payload. Collision risk is negligible at corpus scale."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Build a key that identifies and orders documents, even with null or duplicate IDs.

    Null IDs sort last. A hash of the text breaks ties between rows with the same ID.
    """
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return F.struct(rank.alias("rank"), F.xxhash64(text_or_empty()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    An expression that is used inside an array function is otherwise evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns.

    The struct passes through ``explode``, so a downstream filter on a field does not recompute it.
    """
    temp_col = unique_column_name(df, "record")
    exploded = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
