"""Evaluate alternatives to the default segmentation: other values of k and one-hot distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.cluster_quality import score_clusterings
from aislewise.operators.joins import Lookup
from aislewise.operators.one_hot_kmeans import one_hot_kmeans, spread_starts
from aislewise.plans.segments.features import (
    CENTRE_COLUMNS,
    FEATURE_COLUMNS,
    SEGMENT_COUNT,
    filter_complete_responses,
    count_feature_combinations,
    build_training_points,
)

# Fitting converges when no point changes cluster. Reaching this limit raises an error.
_MAX_CONVERGENCE_ITERATIONS = 1_000


def compare_segment_counts(
    survey: DataFrame, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Fit k-means for each k in shared passes, and score each fit by cost and silhouette."""
    _, points = build_training_points(survey)
    initial_centres = points.spread_starts(max(k_values))
    centre_sets = [initial_centres[:k] for k in k_values if k <= len(initial_centres)]
    fits = points.fit(
        centre_sets, _MAX_CONVERGENCE_ITERATIONS, refill_empty=True, must_settle=True
    )
    centre_cols = (
        F.col("centre")[axis].alias(name) for axis, name in enumerate(CENTRE_COLUMNS)
    )
    return score_clusterings(points, fits).select(
        "k",
        F.col("cluster").alias("segment"),
        *centre_cols,
        "size",
        "cost",
        "silhouette",
    )


def fit_categorical_segments(survey: DataFrame, k: int = SEGMENT_COUNT) -> DataFrame:
    """Cluster complete responses with one-hot k-means, so a question's labels are equidistant."""
    responses = filter_complete_responses(survey).select(
        "response_id", *FEATURE_COLUMNS
    )
    points = count_feature_combinations(responses)
    clustered = one_hot_kmeans(
        points,
        FEATURE_COLUMNS,
        spread_starts(points, FEATURE_COLUMNS, k),
        _MAX_CONVERGENCE_ITERATIONS,
    )
    return (
        Lookup.of(clustered.drop("weight"))
        .join_to(responses, FEATURE_COLUMNS)
        .select("response_id", F.col("cluster").alias("segment"), "squared_distance")
    )
