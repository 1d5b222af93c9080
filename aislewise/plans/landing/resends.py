"""Detect record-level changes in files that are resent under the same name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions import csv_lines
from aislewise.operators.joins import Lookup
from aislewise.operators.ordered import with_lag
from aislewise.sources.landing import explode_record_lines, with_header
from aislewise.workspace import materialize

_CHANGE_COUNT_COLUMNS = ("kept_records", "added_records", "removed_records")


def compare_resent_files(files: DataFrame) -> DataFrame:
    """Count unchanged, added and removed records between each resend and its previous delivery.

    Records are compared by column name and value, as parsed during ingestion. Quoting, line
    endings and column order are therefore ignored, but a corrected header counts as a change. A
    duplicate file has no added or removed records. Only resends and the files they replace are
    parsed.
    """
    partition_cols = ["feed", "file_name"]
    order_cols = ["arrived_at", "file_id"]
    with_previous = with_lag(
        files.drop("content"), partition_cols, order_cols, "file_id", "replaces"
    )
    resends = materialize(with_previous.dropna(subset="replaces").drop("arrived_at"))
    resend_file_pairs = resends.select(
        F.col("file_id").alias("resend"),
        F.explode(F.array("file_id", "replaces")).alias("file_id"),
    )
    resend_lookup = Lookup.of(resend_file_pairs)
    lines = explode_record_lines(
        files,
        ["resend", _header_positions().alias("columns")],
        lambda df: with_header(resend_lookup.join_to_unique(df, ["file_id"], "inner")),
    )
    # Explode a single-element array so Spark does not re-evaluate the split for every column.
    parsed_lines = lines.withColumn(
        "fields", F.explode(F.array(csv_lines.split_fields(F.col("line"))))
    )
    is_new = F.col("file_id") == F.col("resend")
    record_counts = parsed_lines.groupBy(
        "resend", _name_value_pairs().alias("record")
    ).agg(F.count_if(is_new).alias("new"), F.count_if(~is_new).alias("old"))
    unchanged_count = F.least("new", "old")
    count_exprs = (
        unchanged_count,
        F.col("new") - unchanged_count,
        F.col("old") - unchanged_count,
    )
    changes = record_counts.groupBy(F.col("resend").alias("file_id")).agg(
        *(
            F.sum(expr).alias(name)
            for expr, name in zip(count_exprs, _CHANGE_COUNT_COLUMNS)
        )
    )
    return resends.join(changes, "file_id", "left").fillna(
        0, list(_CHANGE_COUNT_COLUMNS)
    )


def _header_positions() -> Column:
    """Return the sorted, distinct header names, each with its first zero-based position."""

    def with_position(name: Column) -> Column:
        position = (F.array_position("names", name) - 1).cast("int")
        return F.struct(name.alias("name"), position.alias("position"))

    return F.transform(F.sort_array(F.array_distinct("names")), with_position)


def _name_value_pairs() -> Column:
    """Return a record's name-value pairs, excluding empty and missing fields."""
    pairs = F.transform(
        "columns", lambda col: F.array(col["name"], F.get("fields", col["position"]))
    )
    return F.filter(pairs, lambda pair: pair[1] != "")
