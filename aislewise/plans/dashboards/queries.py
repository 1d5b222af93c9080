"""Dashboard refresh job that runs on the survey table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans.dashboards.refresh import (
    refresh_shopper_reports,
    read_serving_metrics,
)
from aislewise.sinks.lake import Lake
from aislewise.sources.survey import as_survey_export
from aislewise.sources.tables import load_table


def shopper_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three shopper analyses on the survey CSV export and return the serving metrics."""
    lake = Lake.fresh(spark)
    with as_survey_export(load_table(spark, data_dir, "survey_responses")) as export:
        refresh_shopper_reports(spark, export, lake)
    return read_serving_metrics(lake.serving)
