"""Build, read and compare small tables."""

import math
from datetime import datetime, timezone

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.operators.frames import literal_frame
from aislewise.sources.tables import TABLE_SCHEMAS


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def make_raw_table(spark, table_name, records):
    """Build a DataFrame from dicts using the raw table's schema; missing columns are null."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    return literal_frame(
        spark, [tuple(map(row.get, schema.names)) for row in records], schema
    )


def read_parquet_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def evaluate_column_function(spark, column_fn, values, value_type="string"):
    """Apply a column function to each value, exercising codegen as a real scan would."""
    input_df = literal_frame(
        spark, list(enumerate(values)), f"id int, value {value_type}"
    )
    result_df = input_df.repartition(1).select("id", column_fn(F.col("value")))
    return [result for _, result in sorted(result_df.collect(), key=lambda row: row[0])]


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(table):
    """Collect a DataFrame or Arrow table as tuples, with timestamps as naive UTC datetimes."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in columns
            )
        )
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a tolerance for floating-point values only."""
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _is_close(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
