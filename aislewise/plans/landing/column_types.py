"""Infer the column types of every landed file in one pass.

Spark's ``inferSchema`` returns one schema per read, so it would need a separate job for each file.
Instead, each value is mapped to a bitmask of its compatible types, and a column's type is derived
from the bitwise AND of its masks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions import csv_lines
from aislewise.functions.parsing import NUMBER_PATTERN, parse_date
from aislewise.sources.landing import explode_record_lines, with_header

# Ordered from narrowest to widest. Values that match none of these fall back to string.
_TYPES = ("int", "bigint", "double", "date", "timestamp")

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return one row per file and column with its name, non-empty count and inferred type."""
    header_columns = with_header(files).select(
        "file_id", F.posexplode("header").alias("index", "column_name")
    )
    fields = explode_record_lines(files).select(
        "file_id",
        F.posexplode(csv_lines.split_fields(F.col("line"))).alias("index", "field"),
    )
    column_stats = (
        fields.filter(F.col("field") != "")
        .withColumn("value", F.trim("field"))
        .groupBy("file_id", "index")
        .agg(
            F.count("*").alias("filled"),
            F.bit_and(_compatible_types_mask(F.col("value"))).alias("fits"),
        )
    )
    candidate_types = (
        F.when(F.col("fits").bitwiseAND(_type_mask(name)) != 0, name) for name in _TYPES
    )
    return header_columns.join(column_stats, ["file_id", "index"], "left").select(
        "file_id",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
    )


def _compatible_types_mask(value: Column) -> Column:
    integer_mask = (
        F.when(value.try_cast("int").isNotNull(), _type_mask("int", "bigint", "double"))
        .when(value.try_cast("bigint").isNotNull(), _type_mask("bigint", "double"))
        .otherwise(_type_mask("double"))
    )
    return (
        F.when(value.rlike(r"^[+-]?\d+\z"), integer_mask)
        .when(value.rlike(rf"^(?:{NUMBER_PATTERN}|NaN)\z"), _type_mask("double"))
        .when(parse_date(value).isNull(), 0)
        .when(value.rlike(rf"^{_DATE_PATTERN}\z"), _type_mask("date", "timestamp"))
        .when(
            value.rlike(rf"^{_DATE_PATTERN}[ T]{_TIME_PATTERN}\z"),
            _type_mask("timestamp"),
        )
        .otherwise(0)
    )


def _type_mask(*type_names: str) -> int:
    return sum(1 << _TYPES.index(name) for name in type_names)
