"""Survey reports and models, run on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans.survey import profiling, recommendations, relationships
from aislewise.plans.survey.reason_model import ReasonModel
from aislewise.plans.survey.scoring import (
    SCORED_ANSWERS,
    get_recommendation_respondents,
)
from aislewise.sinks.lake import Lake
from aislewise.sources.survey import as_survey_export, read_survey
from aislewise.sources.tables import load_table


def recommendation_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve mean helpfulness and satisfaction per recommendation frequency, from the CSV export."""
    with as_survey_export(_load_survey(spark, data_dir)) as export:
        respondents = get_recommendation_respondents(
            read_survey(spark, export, infer_types=True)
        )
        report = recommendations.compute_effectiveness(respondents)
        return Lake.fresh(spark).serve(recommendations.EFFECTIVENESS_TABLE, report)


def recommendation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's numeric recommendation scores, for drill-down and modelling."""
    return _load_respondents(spark, data_dir).select(
        "response_id", *SCORED_ANSWERS, "shopping_satisfaction", "rating_accuracy"
    )


def recommendation_respondent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents per recommendation frequency."""
    return recommendations.count_respondents(_load_respondents(spark, data_dir))


def recommendation_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate recommendation frequency and helpfulness, with mean satisfaction per cell."""
    return recommendations.build_crosstab(_load_respondents(spark, data_dir))


def recommendation_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the satisfaction uplift of shoppers with recommendations over those without."""
    return recommendations.uplift(_load_respondents(spark, data_dir))


def recommendation_adjusted_satisfaction(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute satisfaction per recommendation frequency, adjusted for shopping habits."""
    return recommendations.adjusted_satisfaction(_load_respondents(spark, data_dir))


def recommendation_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly reach and effectiveness of recommendations across both waves."""
    waves = _load_survey(spark, data_dir).unionByName(_next_wave(spark, data_dir))
    return recommendations.compute_monthly_trend(get_recommendation_respondents(waves))


def recommendation_wave_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommendation effectiveness between the survey and its next wave."""
    next_wave = get_recommendation_respondents(_next_wave(spark, data_dir))
    return recommendations.compare_waves(_load_respondents(spark, data_dir), next_wave)


def survey_repeated_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate submissions, which are double-counted in every report."""
    return profiling.find_duplicate_responses(_load_survey(spark, data_dir))


def survey_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, labels and spelling variants of each answer column."""
    return profiling.profile_answers(_load_survey(spark, data_dir))


def survey_wave_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure answer drift in the next wave, to decide when segments need refitting."""
    return profiling.compute_wave_drift(
        _load_survey(spark, data_dir), _next_wave(spark, data_dir)
    )


def survey_score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations among the recommendation scores and the three ratings."""
    return relationships.compute_correlations(
        relationships.count_measure_combinations(_load_survey(spark, data_dir))
    )


def survey_answer_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each pair of categorical answers."""
    return relationships.compute_associations(_load_survey(spark, data_dir))


def satisfaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model to separate the effects of recommendations and reviews on satisfaction."""
    target = "shopping_satisfaction"
    predictors = [name for name in relationships.MEASURES if name != target]
    counts = relationships.count_measure_combinations(_load_survey(spark, data_dir))
    return relationships.fit_linear_regression(counts, target, predictors)


def abandonment_reason_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the survey's abandonment reasons, and predict them for the next wave."""
    return ReasonModel.fit(_load_survey(spark, data_dir)).predict(
        _next_wave(spark, data_dir)
    )


def _load_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "survey_responses")


def _next_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "survey_next_wave")


def _load_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_recommendation_respondents(_load_survey(spark, data_dir))
