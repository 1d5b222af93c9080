"""Find schema drift and malformed records in landed files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions import csv_lines
from aislewise.sinks.datasets import replace_dataset
from aislewise.sinks.lake import Lake
from aislewise.sources.feeds import FEEDS
from aislewise.sources.landing import explode_record_lines, with_header


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's header against its feed's columns, ignoring case and surrounding spaces.

    ``verdict`` is the first match among ``empty``, ``missing``, ``extra``, ``reordered`` and
    ``ok``. Empty column names are ignored and repeated names are deduplicated.
    """
    expected = F.col("expected")
    actual = F.col("found")
    feed_column_cases = (
        F.when(F.col("feed") == feed.name, F.lit(list(feed.columns))) for feed in FEEDS
    )
    known_feed_files = files.filter(F.col("feed").isin([feed.name for feed in FEEDS]))
    headers = with_header(known_feed_files).select(
        "file_id",
        "feed",
        F.coalesce(*feed_column_cases).alias("expected"),
        F.array_distinct(F.array_remove("names", "")).alias("found"),
    )
    missing_cols = F.coalesce(F.array_except(expected, actual), expected)
    extra_cols = F.array_except(actual, expected)
    verdict = (
        F.when(actual.isNull(), "empty")
        .when(F.size(missing_cols) > 0, "missing")
        .when(F.size(extra_cols) > 0, "extra")
        .when(actual != expected, "reordered")
        .otherwise("ok")
    )
    return headers.select(
        "file_id",
        "feed",
        F.concat_ws(",", F.sort_array(missing_cols)).alias("missing_columns"),
        F.concat_ws(",", F.sort_array(extra_cols)).alias("extra_columns"),
        verdict.alias("verdict"),
    )


def find_malformed_records(files: DataFrame) -> DataFrame:
    """Return records that a permissive read would pad or truncate, with file, line and error."""
    expected = F.col("expected_fields")
    actual = F.col("found_fields")
    lines = explode_record_lines(
        with_header(files), [F.size("header").alias("expected_fields")]
    )
    has_unclosed_quote = csv_lines.has_open_quote(F.col("line"))
    error_type = (
        F.when(has_unclosed_quote, "open_quote")
        .when(actual < expected, "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        lines.withColumn("found_fields", csv_lines.count_fields(F.col("line")))
        .filter(has_unclosed_quote | (actual != expected))
        .select(
            "file_id", "line_no", error_type.alias("problem"), expected, actual, "line"
        )
        .withColumnRenamed("line", "line_text")
    )


def quarantine_malformed_records(files: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the quarantine dataset with the malformed records and return its contents."""
    return replace_dataset(
        find_malformed_records(files), lake.quarantine("file_records")
    )
