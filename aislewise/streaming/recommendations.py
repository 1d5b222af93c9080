"""Incrementally update the recommendation report as survey responses arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.plans.survey.scoring import get_recommendation_respondents
from aislewise.sinks.datasets import read_dataset, replace_dataset
from aislewise.sinks.lake import Lake
from aislewise.streaming.runner import for_each_batch
from aislewise.workspace import path_exists

LIVE_EFFECTIVENESS_TABLE = "live_recommendation_effectiveness"

_MEAN_COLUMNS = {
    "helpfulness": "helpfulness_score",
    "satisfaction": "shopping_satisfaction",
}


def start_effectiveness_report(
    history: DataFrame, responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Publish the report over the stored ``history`` and the stream of new ``responses``.

    The history is read on the first run only, and saved as partial aggregates with the checkpoint.
    """
    checkpoint = lake.checkpoint(LIVE_EFFECTIVENESS_TABLE)
    history_dir = f"{checkpoint}/history"
    if not path_exists(history.sparkSession, f"{history_dir}/_SUCCESS"):
        replace_dataset(_compute_partial_aggregates(history), history_dir)

    def publish_report(stream_aggs: DataFrame, _batch_id: int) -> None:
        history_aggs = read_dataset(
            stream_aggs.sparkSession, history_dir, stream_aggs.schema
        )
        lake.serving.replace(
            LIVE_EFFECTIVENESS_TABLE,
            _build_report(history_aggs.unionByName(stream_aggs)),
        )

    return for_each_batch(
        _compute_partial_aggregates(responses),
        "complete",
        publish_report,
        checkpoint,
        every,
    )


def _compute_partial_aggregates(survey: DataFrame) -> DataFrame:
    """Compute sums and counts per frequency score. Unlike means, they can be merged later."""
    return (
        get_recommendation_respondents(survey)
        .dropna(subset="freq_score")
        .groupBy("freq_score")
        .agg(
            F.count("*").alias("respondents"),
            *(
                F.sum(column).alias(f"{name}_sum")
                for name, column in _MEAN_COLUMNS.items()
            ),
            *(
                F.count(column).alias(f"{name}_count")
                for name, column in _MEAN_COLUMNS.items()
            ),
        )
    )


def _build_report(partial_aggs: DataFrame) -> DataFrame:
    means = (
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"avg_{name}")
        for name in _MEAN_COLUMNS
    )
    return partial_aggs.groupBy("freq_score").agg(
        F.sum("respondents").alias("respondents"), *means
    )
