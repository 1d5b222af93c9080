"""End-to-end shopper pipeline: ingest the survey, run three analyses and load serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.plans.cart.events import REASON, build_survey_messages
from aislewise.plans.cart.reasons import ABANDONMENT_TABLE
from aislewise.plans.segments.publishing import SEGMENTS_TABLE, publish_segments
from aislewise.plans.survey.recommendations import (
    EFFECTIVENESS_TABLE,
    compute_effectiveness,
)
from aislewise.plans.survey.scoring import get_recommendation_respondents
from aislewise.sinks.datasets import replace_dataset
from aislewise.sinks.lake import Lake
from aislewise.sinks.serving import ServingStore
from aislewise.sources.csv_files import CsvSource
from aislewise.sources.streams import temporary_inbox
from aislewise.sources.survey import read_survey
from aislewise.streaming.cart_counts import start_reason_counts
from aislewise.workspace import scratch_folder

PROCESSED_SURVEY = "survey_responses"


def refresh_shopper_reports(spark: SparkSession, export: CsvSource, lake: Lake) -> None:
    """Overwrite the processed survey, the curated segments and the three serving tables."""
    survey = replace_dataset(
        read_survey(spark, export), lake.processed(PROCESSED_SURVEY)
    )
    publish_segments(survey, lake)
    lake.serving.replace(
        EFFECTIVENESS_TABLE,
        compute_effectiveness(get_recommendation_respondents(survey)),
    )
    messages = build_survey_messages(survey)
    # Each export is a full snapshot, so every run uses its own topic and a new checkpoint.
    with temporary_inbox(messages) as topic, scratch_folder(
        spark, "checkpoint"
    ) as checkpoint:
        topic.deliver(messages)
        query = start_reason_counts(
            topic.stream(), lake, console_rows=0, checkpoint=checkpoint
        )
        query.awaitTermination()


def read_serving_metrics(store: ServingStore) -> DataFrame:
    """Read metrics from the three serving tables as ``report``, ``item`` and ``metric`` rows."""
    abandonment = store.read(ABANDONMENT_TABLE).select(
        F.lit("abandonment").alias("report"),
        F.col(REASON).alias("item"),
        F.col("count").cast("double").alias("metric"),
    )
    recommendations = (
        store.read(EFFECTIVENESS_TABLE)
        .select(
            F.col("freq_score").cast("string").alias("item"),
            F.col("avg_helpfulness").alias("helpfulness"),
            F.col("avg_satisfaction").alias("satisfaction"),
        )
        .unpivot("item", None, "report", "metric")
    )
    segments = (
        store.read(SEGMENTS_TABLE, split_by="response_id")
        .select(
            F.lit("segments").alias("report"),
            F.count("*").cast("double").alias("rows"),
            F.count_distinct("segment").cast("double").alias("segments"),
        )
        .unpivot("report", None, "item", "metric")
    )
    return abandonment.unionByName(recommendations).unionByName(segments)
