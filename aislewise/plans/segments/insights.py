"""Segment-level reports. Input responses must have a ``segment`` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import most_frequent_label, sum_where
from aislewise.functions.parsing import parse_number
from aislewise.operators.frames import grand_total
from aislewise.operators.kmeans import Centres
from aislewise.plans.segments.features import CENTRE_COLUMNS
from aislewise.plans.survey.recommendations import effect_measures
from aislewise.plans.survey.scoring import with_scores
from aislewise.workspace import materialize

_SATISFACTION = "shopping_satisfaction"
_TOP_ANSWERS = {
    "purchase_frequency": "top_purchase",
    "browsing_frequency": "top_browsing",
    "cart_completion_frequency": "top_completion",
    "cart_abandonment_factors": "top_reason",
    "recommendation_helpfulness": "top_helpfulness",
}


def build_segment_profiles(responses: DataFrame, centres: Centres) -> DataFrame:
    """Compute each segment's centre, size, top answers and mean satisfaction in one pass."""
    answers = responses.unpivot(
        "segment", [*_TOP_ANSWERS, _SATISFACTION], "question", "label"
    )
    count = F.col("count")
    is_satisfaction = F.col("question") == _SATISFACTION
    rating = F.when(is_satisfaction, parse_number(F.col("label")))
    mean_rating = F.try_divide(
        F.sum(rating * count), sum_where(rating.isNotNull(), count)
    )
    segments = materialize(
        answers.groupBy("segment", "question", "label")
        .count()
        .groupBy("segment")
        .agg(
            sum_where(is_satisfaction, count).alias("size"),
            *(
                _top_answer(question).alias(name)
                for question, name in _TOP_ANSWERS.items()
            ),
            mean_rating.alias("avg_satisfaction"),
        )
    )
    centre = F.get(
        F.lit([list(point) for point in centres]).cast("array<array<double>>"),
        "segment",
    )
    return segments.select(
        "segment",
        *(centre[axis].alias(name) for axis, name in enumerate(CENTRE_COLUMNS)),
        "size",
        (F.col("size") / grand_total(segments, "size")).alias("share"),
        *_TOP_ANSWERS.values(),
        "avg_satisfaction",
    )


def compute_recommendation_effect(responses: DataFrame) -> DataFrame:
    """Aggregate recommendation metrics by segment and recommendation frequency.

    ``uplift`` is mean satisfaction minus the segment's no-recommendation baseline.
    """
    metrics = (
        with_scores(responses)
        .dropna(subset="freq_score")
        .groupBy("segment", "freq_score")
        .agg(*effect_measures())
    )
    baseline_satisfaction = F.when(F.col("freq_score") == 0, F.col("avg_satisfaction"))
    segment_baseline = F.max(baseline_satisfaction).over(Window.partitionBy("segment"))
    return metrics.withColumn("uplift", F.col("avg_satisfaction") - segment_baseline)


def _top_answer(question: str) -> Column:
    label = F.when(F.col("question") == question, F.col("label"))
    return most_frequent_label(label, F.col("count"))["label"]
