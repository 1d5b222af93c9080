"""Convert survey answers to numeric scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.nulls import any_null
from aislewise.functions.parsing import parse_number
from aislewise.functions.scores import ordinal_score
from aislewise.sources.feeds import RATINGS

# Answer levels for both recommendation questions, ordered by score: 0, 1 and 2.
RECOMMENDATION_LEVELS = ("No", "Sometimes", "Yes")

SCORED_ANSWERS = {
    "freq_score": "personalized_recommendation_frequency",
    "helpfulness_score": "recommendation_helpfulness",
}


def with_scores(survey: DataFrame) -> DataFrame:
    """Add both recommendation scores and parse ratings as numbers. Invalid values become null."""
    scores = {
        score: ordinal_score(F.col(answer).cast("string"), RECOMMENDATION_LEVELS)
        for score, answer in SCORED_ANSWERS.items()
    }
    ratings = {name: parse_number(F.col(name).cast("string")) for name in RATINGS}
    return survey.withColumns(scores | ratings)


def get_recommendation_respondents(survey: DataFrame) -> DataFrame:
    """Return scored responses where both recommendation answers are non-null, even if invalid."""
    return with_scores(survey.filter(~any_null(SCORED_ANSWERS.values())))
