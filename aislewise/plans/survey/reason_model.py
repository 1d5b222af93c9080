"""Predict a shopper's cart abandonment reason from their other survey answers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.classifier import Classifier
from aislewise.sources.feeds import SURVEY

OTHER_REASON = "(other)"

_REASON = "cart_abandonment_factors"


@dataclass(frozen=True)
class ReasonModel:
    """A multinomial logistic regression over the most frequent reasons and a catch-all class."""

    classes: list[str]
    classifier: Classifier

    @classmethod
    def fit(cls, survey: DataFrame, max_reasons: int = 5) -> "ReasonModel":
        """Fit the model on all responses with a non-null reason."""
        labelled = survey.dropna(subset=_REASON)
        reason_counts = (
            labelled.groupBy(_REASON).count().orderBy(F.desc("count"), _REASON)
        )
        top_reasons = [
            reason
            for reason, _ in reason_counts.take(max_reasons)
            if reason != OTHER_REASON
        ]
        classes = [*top_reasons, OTHER_REASON]
        features = {name: F.col(name) for name in SURVEY.columns if name != _REASON}
        label_index = F.array_position(F.lit(classes), _reason_class(classes)) - 1
        classifier = Classifier.fit(
            labelled, features, label_index, len(classes), penalty=10.0, slots=1 << 12
        )
        return cls(classes, classifier)

    def predict(self, survey: DataFrame) -> DataFrame:
        """Return each response's actual class, predicted class and prediction probability."""
        probability = F.array_max("probabilities")
        predicted_position = F.array_position("probabilities", probability).cast("int")
        return self.classifier.with_probabilities(survey).select(
            "response_id",
            _reason_class(self.classes).alias("actual_reason"),
            F.element_at(F.lit(self.classes), predicted_position).alias(
                "predicted_reason"
            ),
            probability.alias("probability"),
        )


def _reason_class(classes: list[str]) -> Column:
    reason = F.col(_REASON)
    return F.when(reason.isin(classes), reason).when(reason.isNotNull(), OTHER_REASON)
