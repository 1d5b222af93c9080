"""Fit and persist the customer segmentation model, and score new data with it."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.nulls import any_null
from aislewise.operators.frames import literal_frame
from aislewise.operators.joins import Lookup, fits_broadcast
from aislewise.operators.kmeans import Centres, nearest_centre_index, squared_distance
from aislewise.operators.label_index import LABEL_INDEX_SCHEMA, LabelIndex
from aislewise.plans.segments.features import (
    FEATURE_INDEX_COLUMNS,
    FEATURE_COLUMNS,
    INDEX_COLUMNS,
    MAX_ITERATIONS,
    SEGMENT_COUNT,
    count_feature_combinations,
    build_indexed_points,
    build_training_points,
)
from aislewise.sinks.datasets import replace_dataset

SEGMENT_MODEL = "segments"

_CENTRES_SCHEMA = "segment int, centre array<double>"


@dataclass(frozen=True)
class SegmentModel:
    """K-means model holding a label index and cluster centres ordered by segment ID."""

    labels: LabelIndex
    centres: Centres

    @classmethod
    def fit(
        cls, survey: DataFrame, k: int = SEGMENT_COUNT, seed: int | None = None
    ) -> "SegmentModel":
        """Fit on the complete responses, assigning segment IDs in ascending centre order.

        Initialization is deterministic. A ``seed`` adds a random initialization, and the better
        fit is kept. In both cases the result is independent of the Spark cluster and row order.
        """
        labels, points = build_training_points(survey)
        centre_sets = [points.spread_starts(k)]
        if seed is not None:
            centre_sets.append(points.spread_starts(k, seed))
        fits = points.fit(centre_sets, MAX_ITERATIONS, refill_empty=seed is not None)
        return cls(labels, points.best([sorted(centres) for centres in fits]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by ``save``."""
        labels = spark.read.schema(LABEL_INDEX_SCHEMA).parquet(f"{path}/labels")
        centre_rows = (
            spark.read.schema(_CENTRES_SCHEMA).parquet(f"{path}/centres").collect()
        )
        centres = [tuple(centre) for _, centre in sorted(centre_rows)]
        return cls(LabelIndex(Lookup(labels, fits_broadcast(labels))), centres)

    def save(self, path: str) -> None:
        """Write the label index and the centres as two Parquet datasets."""
        spark = self.labels.table.sparkSession
        replace_dataset(self.labels.table, f"{path}/labels")
        centres_df = literal_frame(
            spark, list(enumerate(self.centres)), _CENTRES_SCHEMA
        )
        replace_dataset(centres_df.coalesce(1), f"{path}/centres")

    def refit(self, survey: DataFrame) -> "SegmentModel":
        """Warm-start a fit on a new survey wave, preserving the label index and segment IDs."""
        points = build_indexed_points(count_feature_combinations(survey), self.labels)
        [centres] = points.fit([self.centres], MAX_ITERATIONS)
        return SegmentModel(self.labels, centres)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the three index columns, ``outcome``, ``segment`` and ``squared_distance``.

        The outcome is ``scored``, ``incomplete`` or ``unseen_label``. Only scored rows are
        assigned a segment.
        """
        outcome = (
            F.when(any_null(FEATURE_COLUMNS), "incomplete")
            .when(any_null(INDEX_COLUMNS), "unseen_label")
            .otherwise("scored")
        )
        distances = F.array(
            *(squared_distance(INDEX_COLUMNS, centre) for centre in self.centres)
        )
        encoded = self.labels.encode(df, FEATURE_INDEX_COLUMNS)
        return encoded.withColumn("distances", distances.cast("array<double>")).select(
            *encoded.columns,
            outcome.alias("outcome"),
            nearest_centre_index(F.col("distances")).alias("segment"),
            F.array_min("distances").alias("squared_distance"),
        )


def compute_segment_migration(
    survey: DataFrame, old: SegmentModel, new: SegmentModel
) -> DataFrame:
    """Count responses per (old, new) segment pair, with the new segment's centre shift."""
    old_assignments = (
        old.score(count_feature_combinations(survey))
        .dropna(subset="segment")
        .select(*FEATURE_COLUMNS, "weight", F.col("segment").alias("old_segment"))
    )
    shifts = F.lit(
        [math.dist(*pair) for pair in zip(old.centres, new.centres, strict=True)]
    )
    return (
        new.score(old_assignments)
        .groupBy("old_segment", F.col("segment").alias("new_segment"))
        .agg(F.sum("weight").alias("responses"))
        .withColumn("centre_shift", F.get(shifts.cast("array<double>"), "new_segment"))
    )
