"""Promote landed CSV files to one Parquet dataset per feed."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.sinks.datasets import replace_dataset
from aislewise.sinks.lake import Lake
from aislewise.sources.feeds import FEEDS, Feed
from aislewise.sources.landing import (
    parse_feed_records,
    get_latest_deliveries,
    build_delivery_filter,
)
from aislewise.workspace import materialize


def ingest_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite each feed's processed dataset with the records from its latest deliveries.

    Values remain strings, and every record keeps its ``file_id`` and ``file_name``. Returns the
    ``records`` and ``null_fields`` counts in the processed zone for each loaded file.
    """
    known_feed_files = files.filter(F.col("feed").isin([feed.name for feed in FEEDS]))
    latest_files = materialize(
        get_latest_deliveries(known_feed_files).select("file_id", "feed", "file_name")
    )
    delivery_filter = build_delivery_filter(files, latest_files)
    feed_stats = []
    for feed in FEEDS:
        records = parse_feed_records(files, feed, ["file_name"], delivery_filter)
        feed_stats.append(
            _count_records_and_nulls(
                replace_dataset(records, lake.processed(feed.name)), feed
            )
        )
    file_stats = reduce(DataFrame.unionByName, feed_stats)
    return latest_files.join(file_stats, "file_id", "left").fillna(
        0, ["records", "null_fields"]
    )


def _count_records_and_nulls(records: DataFrame, feed: Feed) -> DataFrame:
    null_count = reduce(
        add, (F.col(name).isNull().cast("int") for name in feed.columns)
    )
    return records.groupBy("file_id").agg(
        F.count("*").alias("records"), F.sum(null_count).alias("null_fields")
    )
