"""Publish survey responses with their customer segments."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.plans.segments.features import (
    INDEX_COLUMNS,
    PUBLISHED_ANSWERS,
    PUBLISHED_SEED,
    SEGMENT_COUNT,
    filter_complete_responses,
)
from aislewise.plans.segments.model import SegmentModel
from aislewise.sinks.datasets import replace_dataset
from aislewise.sinks.lake import Lake
from aislewise.workspace import materialize

SEGMENTS_DATASET = "customer_segments"
SEGMENTS_TABLE = "CustomerSegments"


def cluster_responses(survey: DataFrame, model: SegmentModel) -> DataFrame:
    """Score complete responses, adding label indexes and MLlib ``features`` and ``prediction``."""
    responses = filter_complete_responses(survey).select(
        "response_id", *PUBLISHED_ANSWERS
    )
    assembler = VectorAssembler(inputCols=list(INDEX_COLUMNS), outputCol="features")
    return assembler.transform(model.score(responses)).select(
        *responses.columns,
        *INDEX_COLUMNS,
        "features",
        F.col("segment").alias("prediction"),
    )


def flatten_segments(clustered: DataFrame) -> DataFrame:
    """Flatten clustered rows for the SQL serving table.

    The table cannot store vectors, so only the first element of ``features`` is kept.
    """
    return clustered.select(
        *clustered.drop("features", "prediction").columns,
        vector_to_array("features")[0].alias("feature"),
        F.col("prediction").alias("segment"),
    )


def publish_segments(
    survey: DataFrame, lake: Lake, k: int = SEGMENT_COUNT, seed: int = PUBLISHED_SEED
) -> None:
    """Cluster the survey and overwrite the curated segments dataset and its serving table."""
    # Fitting and scoring both read the responses; materialize to avoid parsing a CSV export twice.
    responses = materialize(
        filter_complete_responses(survey).select("response_id", *PUBLISHED_ANSWERS)
    )
    clustered = cluster_responses(responses, SegmentModel.fit(responses, k, seed))
    stored = replace_dataset(clustered, lake.curated(SEGMENTS_DATASET))
    lake.serving.replace(SEGMENTS_TABLE, flatten_segments(stored))
