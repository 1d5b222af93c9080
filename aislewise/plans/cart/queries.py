"""Cart abandonment jobs and reports that run on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.messages import decode_body
from aislewise.plans.cart import audit, reasons, shoppers, trends
from aislewise.plans.cart.events import parse_events, parse_reasons, publish_survey
from aislewise.sinks.datasets import replace_dataset
from aislewise.sinks.lake import Lake
from aislewise.sources.survey import as_survey_export, read_survey
from aislewise.sources.tables import load_table
from aislewise.workspace import generate_unique_path


def publish_survey_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the survey export to a directory as cart messages and return the decoded bodies."""
    topic_path = generate_unique_path(spark, "topic")
    with as_survey_export(load_table(spark, data_dir, "survey_responses")) as export:
        publish_survey(read_survey(spark, export), "parquet", {"path": topic_path})
    return spark.read.parquet(topic_path).select(
        "response_id", decode_body(F.col("body")).alias("body")
    )


def parse_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored messages into a flat dataset in the processed zone."""
    events = _load_events(spark, data_dir)
    output_df = events.select("partition_id", *events.drop("partition_id").columns)
    return replace_dataset(output_df, Lake.fresh(spark).processed("cart_events"))


def cart_abandonment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reason counts serving table in batch, to backfill or validate the stream."""
    counts = reasons.reason_counts(_load_reasons(spark, data_dir))
    return Lake.fresh(spark).serve(reasons.ABANDONMENT_TABLE, counts)


def top_abandonment_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cart abandonment reasons."""
    return reasons.top_reasons(_load_events(spark, data_dir))


def top_reasons_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reasons per publisher (storefront), with lift over the overall share."""
    return reasons.top_reasons_by_publisher(_load_reasons(spark, data_dir))


def abandonment_reason_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per reason, merging spelling variants."""
    return reasons.merge_reason_variants(_load_reasons(spark, data_dir))


def stream_vs_survey_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of reasons between the survey and the event stream."""
    survey = load_table(spark, data_dir, "survey_responses")
    return reasons.compare_with_survey(_load_reasons(spark, data_dir), survey)


def abandonment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reason's daily count, daily share and rolling seven-day count."""
    return trends.daily_trend(_load_reasons(spark, data_dir))


def abandonment_weekly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reasons per week, with their previous week's rank and count."""
    return trends.weekly_movers(_load_reasons(spark, data_dir))


def abandonment_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a reason spiked, e.g. after a payment or checkout failure."""
    return trends.detect_spike_days(_load_reasons(spark, data_dir))


def abandonment_shopper_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate abandonment metrics for every combination of dashboard shopping habit filters."""
    return shoppers.build_habit_cube(_load_events(spark, data_dir))


def abandonment_driver_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from answer combinations to reasons, keeping those with lift > 1."""
    return shoppers.mine_association_rules(_load_events(spark, data_dir))


def cart_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered messages per broker partition."""
    return audit.audit_deliveries(_load_messages(spark, data_dir))


def cart_sender_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each publisher's retries inflate the abandonment counts."""
    return audit.estimate_sender_retries(_load_messages(spark, data_dir))


def cart_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delay at the consumer and the messages lost at each lateness threshold."""
    return audit.measure_arrival_lateness(
        load_table(spark, data_dir, "cart_deliveries")
    )


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cart_events")


def _load_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reasons(_load_messages(spark, data_dir))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(_load_messages(spark, data_dir))
