"""Logistic regression on categorical and numeric features, tolerating nulls and unseen values."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.workspace import materialize, scratch_folder


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression classifier.

    Features are hashed into a fixed-size vector, so model size is independent of the data and no
    vocabulary is needed. If the training data has fewer than two classes, ``regression`` is
    ``None`` and every row gets the ``prior`` probabilities.
    """

    features: Mapping[str, Column]
    hasher: FeatureHasher
    regression: LogisticRegressionModel | None
    prior: list[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        target: Column,
        classes: int,
        penalty: float,
        slots: int,
    ) -> "Classifier":
        """Fit on the distinct combinations of features and target, weighted by their counts.

        Args:
            df: The training data.
            features: Feature expressions by name. Strings are categorical and numbers are linear.
            target: The class label, in the range ``[0, classes)``.
            classes: The number of classes.
            penalty: The L2 (ridge) penalty on the total loss. It shrinks the coefficients of rare
                categories toward zero, and has less effect as the data grows.
            slots: The size of the hashed feature vector.
        """
        inputs = {f"_{name}": expr for name, expr in features.items()}
        hasher = FeatureHasher(
            numFeatures=slots, inputCols=list(inputs), outputCol="_features"
        )
        weighted_examples = materialize(
            df.withColumns(inputs)
            .groupBy(*inputs, target.cast("int").alias("label"))
            .count()
        )
        class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
        total = sum(class_counts.values())
        prior = [
            class_counts.get(label, 0) / total if total else 1 / classes
            for label in range(classes)
        ]
        if len(class_counts) < 2:
            return cls(inputs, hasher, None, prior)
        estimator = LogisticRegression(
            featuresCol="_features",
            weightCol="count",
            probabilityCol="_probabilities",
            rawPredictionCol="_margins",
            predictionCol="_prediction",
            regParam=penalty / total,
            standardization=False,
            tol=1e-4,
        )
        model = estimator.fit(hasher.transform(weighted_examples))
        return cls(
            inputs, hasher, _strip_training_summary(df.sparkSession, model), prior
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array with the probability of each class."""
        if self.regression is None:
            return df.withColumn("probabilities", F.lit(self.prior))
        hashed = self.hasher.transform(df.withColumns(dict(self.features)))
        return self.regression.transform(hashed).select(
            *df.columns, vector_to_array("_probabilities").alias("probabilities")
        )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Drop the training summary, whose Spark session cannot always be serialized to executors."""
    with scratch_folder(spark, "model") as folder:
        model.save(f"{folder}/regression")
        return LogisticRegressionModel.load(f"{folder}/regression")
