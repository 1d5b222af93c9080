"""Filter survey responses and build the weighted feature points used for segmentation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.nulls import any_null
from aislewise.operators.joins import fits_broadcast
from aislewise.operators.kmeans import WeightedPoints
from aislewise.operators.label_index import LabelIndex
from aislewise.workspace import materialize

SEGMENT_COUNT = 3
MAX_ITERATIONS = 20
PUBLISHED_SEED = 1

# Maps each clustering feature to its label index column.
FEATURE_INDEX_COLUMNS = {
    "purchase_frequency": "purchase_freq_index",
    "browsing_frequency": "browsing_freq_index",
    "cart_completion_frequency": "cart_completion_index",
}
FEATURE_COLUMNS = tuple(FEATURE_INDEX_COLUMNS)
INDEX_COLUMNS = tuple(FEATURE_INDEX_COLUMNS.values())
CENTRE_COLUMNS = ("centre_purchase", "centre_browsing", "centre_completion")

# Answer columns published with the segment. All must be non-null in a complete response.
PUBLISHED_ANSWERS = (
    *FEATURE_COLUMNS,
    "cart_abandonment_factors",
    "customer_reviews_importance",
    "recommendation_helpfulness",
    "shopping_satisfaction",
)


def filter_complete_responses(survey: DataFrame) -> DataFrame:
    """Return responses with no nulls in the published answer columns."""
    return survey.filter(~any_null(PUBLISHED_ANSWERS))


def count_feature_combinations(responses: DataFrame) -> DataFrame:
    """Count responses per feature combination as ``weight``, and materialize the result.

    This is the only scan of the responses during fitting.
    """
    return materialize(
        responses.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
    )


def build_indexed_points(combinations: DataFrame, labels: LabelIndex) -> WeightedPoints:
    """Encode feature combinations as weighted points, dropping any with an unindexed label."""
    points = (
        labels.encode(combinations, FEATURE_INDEX_COLUMNS)
        .select(*INDEX_COLUMNS, "weight")
        .dropna()
    )
    return WeightedPoints(materialize(points), INDEX_COLUMNS)


def build_training_points(survey: DataFrame) -> tuple[LabelIndex, WeightedPoints]:
    """Fit a label index on the complete responses and return it with the encoded points."""
    combinations = count_feature_combinations(filter_complete_responses(survey))
    if not fits_broadcast(combinations):
        labels = LabelIndex.fit(combinations, FEATURE_COLUMNS, "weight")
        return labels, build_indexed_points(combinations, labels)
    # Coalesce small inputs to one partition to avoid shuffles, making each fit pass a single job.
    labels = LabelIndex.fit_small(combinations, FEATURE_COLUMNS, "weight")
    return labels, WeightedPoints(
        build_indexed_points(combinations, labels).table.coalesce(1), INDEX_COLUMNS
    )
