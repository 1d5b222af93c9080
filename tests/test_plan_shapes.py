"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from aislewise.functions.fingerprints import row_fingerprint
from aislewise.operators.ordered import with_lag
from aislewise.operators.ranking import top_per_group
from aislewise.plans.cart.events import REASON, parse_events
from aislewise.plans.cart.reasons import reason_counts
from aislewise.plans.segments.queries import customer_segments
from aislewise.plans.supply.curation import clean_inventory, clean_orders
from aislewise.plans.supply.quality import count_feed_defects
from aislewise.plans.supply.queries import inventory_current, stock_at_order_time
from aislewise.plans.survey.recommendations import compute_effectiveness
from aislewise.plans.survey.scoring import get_recommendation_respondents
from aislewise.sources.feeds import ORDERS
from aislewise.sources.landing import (
    parse_feed_records,
    get_latest_deliveries,
    build_delivery_filter,
)
from aislewise.sources.tables import load_table
from tests.support.plans import get_physical_plan, started_jobs
from tests.support.settings import session_settings

pytestmark = pytest.mark.usefixtures("like_large_data")


@pytest.fixture
def table(spark, small_tables):
    return lambda name: load_table(spark, small_tables, name)


def get_scanned_columns(df):
    [schema] = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(df, "formatted")
    )
    return re.findall(r"(\w+):", schema)


def test_curation_does_not_shuffle(table):
    assert "Exchange" not in get_physical_plan(clean_orders(table("supply_orders_raw")))
    assert "Exchange" not in get_physical_plan(clean_inventory(table("inventory_raw")))


def test_duplicate_detection_shuffles_only_distinct_row_fingerprints(table):
    orders_df = table("supply_orders_raw")

    plan = get_physical_plan(count_feed_defects(orders_df, table("inventory_raw")))

    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n\W*(.*)", re.sub(r"#\d+", "", plan)
    )
    assert shuffle_inputs == ["HashAggregate(keys=[row], functions=[])"] * 2
    assert len(orders_df.select(row_fingerprint(ORDERS.columns)).first()[0]) == 16


def order_files(spark, num_files, records):
    """Build a DataFrame of `num_files` order files, one per partition."""
    content = F.concat(F.lit("order_id"), F.repeat(F.lit("\nA"), records)).alias(
        "content"
    )
    files_df = spark.range(num_files, numPartitions=num_files)
    return files_df.select(
        F.col("id").alias("file_id"), F.lit("orders").alias("feed"), content
    )


def test_large_landing_zone_is_read_without_shuffle(spark):
    files_df = order_files(
        spark, 100 * spark.sparkContext.defaultParallelism, records=1
    )

    assert "Exchange" not in get_physical_plan(parse_feed_records(files_df, ORDERS))


def test_large_file_is_split_across_partitions(spark):
    records_df = parse_feed_records(order_files(spark, 1, records=100_000), ORDERS)

    partition_sizes_df = records_df.groupBy(F.spark_partition_id()).count()
    assert max(size for _, size in partition_sizes_df.collect()) < 25_000


def test_parsing_with_delivery_filter_is_lazy(spark, table):
    files_df = table("landing_files")
    latest_filter = build_delivery_filter(files_df, get_latest_deliveries(files_df))

    with started_jobs(spark) as jobs:
        records_df = parse_feed_records(files_df, ORDERS, select=latest_filter)

    assert jobs == []
    assert "LeftAnti" in get_physical_plan(records_df)


def test_segmenting_low_cardinality_survey_has_bounded_job_count(spark, small_tables):
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}),
        started_jobs(spark) as jobs,
    ):
        customer_segments(spark, small_tables)

    assert 0 < len(jobs) <= 32


def test_recommendation_report_uses_one_pruned_scan_and_one_shuffle(table):
    report_df = compute_effectiveness(
        get_recommendation_respondents(table("survey_responses"))
    )

    assert get_physical_plan(report_df).count("Exchange") == 1
    assert len(get_scanned_columns(report_df)) == 3
    assert "IsNotNull(recommendation_helpfulness)" in get_physical_plan(
        report_df, "formatted"
    )


def test_filter_on_message_field_does_not_reparse_json(table):
    counts_df = reason_counts(parse_events(table("cart_events")).dropna(subset=REASON))

    assert get_physical_plan(counts_df).count("from_json") == 1
    assert get_scanned_columns(counts_df) == ["body"]


def test_latest_version_selection_aggregates_before_shuffle(spark, small_tables):
    pre_shuffle_plan = get_physical_plan(inventory_current(spark, small_tables)).split(
        "Exchange"
    )[1]

    assert "partial_min_by" in pre_shuffle_plan


def test_top_n_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).select(
        (F.col("id") % 2).alias("key"), F.hash("id").alias("value")
    )

    per_key_plan = get_physical_plan(top_per_group(df, ["key"], ["value"], 10, "rank"))
    global_plan = get_physical_plan(top_per_group(df, [], ["value"], 10, "rank"))

    assert "WindowGroupLimit" in per_key_plan.split("Exchange")[1]
    assert "TakeOrderedAndProject" in global_plan and "Exchange" not in global_plan


def test_stock_at_order_time_does_not_use_join(spark, small_tables):
    assert "Join" not in get_physical_plan(stock_at_order_time(spark, small_tables))


def test_with_lag_spreads_skewed_key_evenly_across_partitions(spark):
    skewed_df = spark.range(80_000).withColumn("key", F.lit("hot"))

    lagged_df = with_lag(skewed_df, ["key"], ["id"], "id", "before")

    partition_sizes_df = lagged_df.groupBy(F.spark_partition_id()).agg(
        F.count("before")
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 15_000
