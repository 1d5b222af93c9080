"""Measure the helpfulness of personalised recommendations and their link to satisfaction.

Input DataFrames are expected to come from ``scoring.get_recommendation_respondents``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.dates import month_start, utc_date
from aislewise.plans.survey.scoring import RECOMMENDATION_LEVELS

EFFECTIVENESS_TABLE = "RecommendationEffectiveness"

_Z_95 = 1.96


def effect_measures() -> list[Column]:
    """Return aggregate expressions for respondent count, mean helpfulness and mean satisfaction.

    Each mean ignores nulls in its own column.
    """
    return [
        F.count("*").alias("respondents"),
        F.avg("helpfulness_score").alias("avg_helpfulness"),
        F.avg("shopping_satisfaction").alias("avg_satisfaction"),
    ]


def compute_effectiveness(respondents: DataFrame) -> DataFrame:
    """Average helpfulness and satisfaction per frequency score, in one scan and one shuffle."""
    return (
        _filter_scored(respondents)
        .groupBy("freq_score")
        .agg(*effect_measures())
        .drop("respondents")
    )


def compare_waves(old_wave: DataFrame, new_wave: DataFrame) -> DataFrame:
    """Compare the two waves' means for the frequency scores that occur in both."""
    old = compute_effectiveness(old_wave).toDF(
        "freq_score", "old_helpfulness", "old_satisfaction"
    )
    new = compute_effectiveness(new_wave).toDF(
        "freq_score", "new_helpfulness", "new_satisfaction"
    )
    changes = {
        f"{measure}_change": F.col(f"new_{measure}") - F.col(f"old_{measure}")
        for measure in ("helpfulness", "satisfaction")
    }
    return old.join(new, "freq_score").withColumns(changes)


def count_respondents(respondents: DataFrame) -> DataFrame:
    """Count respondents per frequency score. Unscored answers are grouped under null."""
    return respondents.groupBy("freq_score").count()


def build_crosstab(respondents: DataFrame) -> DataFrame:
    """Pivot respondent counts and mean satisfaction by helpfulness level, per frequency score."""
    helpfulness = F.col("helpfulness_score")
    satisfaction = F.col("shopping_satisfaction")
    levels = enumerate(RECOMMENDATION_LEVELS)
    cells = {level.lower(): helpfulness == score for score, level in levels}
    counts = [
        F.count_if(in_cell).alias(f"helpful_{level}")
        for level, in_cell in cells.items()
    ]
    unscored_count = F.count_if(helpfulness.isNull()).alias("helpful_other")
    means = [
        F.avg(F.when(in_cell, satisfaction)).alias(f"satisfaction_{level}")
        for level, in_cell in cells.items()
    ]
    return (
        _filter_scored(respondents)
        .groupBy("freq_score")
        .agg(*counts, unscored_count, *means)
    )


def uplift(respondents: DataFrame) -> DataFrame:
    """Compute satisfaction uplift per frequency score, with a 95% confidence interval.

    The baseline is respondents who receive no recommendations.
    """
    satisfaction = F.col("shopping_satisfaction")
    rated = _filter_scored(respondents).filter(satisfaction.isNotNull())

    def build_stats(score: int) -> Column:
        value = F.when(F.col("freq_score") == score, satisfaction)
        return F.struct(
            F.lit(score).alias("freq_score"),
            F.count(value).alias("size"),
            F.avg(value).alias("mean"),
            F.try_divide(F.var_samp(value), F.count(value)).alias("variance_of_mean"),
        )

    treatment_stats = F.array(
        *(build_stats(score) for score in range(1, len(RECOMMENDATION_LEVELS)))
    )
    group_stats = rated.select(
        build_stats(0).alias("baseline"), treatment_stats.alias("compared")
    )
    mean_diff = F.col("mean") - F.col("baseline.mean")
    std_error = F.sqrt(F.col("variance_of_mean") + F.col("baseline.variance_of_mean"))
    return (
        group_stats.select("baseline", F.inline("compared"))
        .filter(F.col("size") > 0)
        .select(
            "freq_score",
            F.col("size").alias("respondents"),
            F.col("baseline.size").alias("baseline_respondents"),
            mean_diff.alias("uplift"),
            std_error.alias("std_error"),
            (mean_diff - _Z_95 * std_error).alias("ci_low"),
            (mean_diff + _Z_95 * std_error).alias("ci_high"),
        )
    )


def adjusted_satisfaction(respondents: DataFrame) -> DataFrame:
    """Compute mean satisfaction per frequency score, adjusted for differences in shopper mix.

    Shoppers are stratified by purchase and browsing frequency, and only strata that have every
    score are used. This is direct standardisation, weighted by stratum size.
    """
    strata_cols = ["purchase_frequency", "browsing_frequency"]
    cell_stats = (
        _filter_scored(respondents)
        .dropna(subset=[*strata_cols, "shopping_satisfaction"])
        .groupBy(*strata_cols, "freq_score")
        .agg(F.count("*").alias("size"), F.avg("shopping_satisfaction").alias("mean"))
    )
    # After aggregation, each stratum has one row per score.
    stratum_window = Window.partitionBy(*strata_cols)
    complete_strata = cell_stats.withColumns(
        {
            "scores": F.count("*").over(stratum_window),
            "stratum_size": F.sum("size").over(stratum_window),
        }
    ).filter(F.col("scores") == len(RECOMMENDATION_LEVELS))

    def weighted_mean(weight_col: str) -> Column:
        return F.sum(F.col("mean") * F.col(weight_col)) / F.sum(weight_col)

    return complete_strata.groupBy("freq_score").agg(
        F.count("*").alias("strata"),
        F.sum("size").alias("respondents"),
        weighted_mean("size").alias("raw_satisfaction"),
        weighted_mean("stratum_size").alias("adjusted_satisfaction"),
    )


def compute_monthly_trend(respondents: DataFrame) -> DataFrame:
    """Compute respondent share and effectiveness per frequency score and UTC month.

    ``satisfaction_change`` is relative to the previous calendar month.
    """
    month = month_start(utc_date(F.col("submitted_at"))).alias("survey_month")
    monthly = (
        _filter_scored(respondents)
        .dropna(subset="submitted_at")
        .groupBy(month, "freq_score")
        .agg(*effect_measures())
    )
    month_index = 12 * F.year("survey_month") + F.month("survey_month")
    prev_month_window = (
        Window.partitionBy("freq_score").orderBy(month_index).rangeBetween(-1, -1)
    )
    month_total = F.sum("respondents").over(Window.partitionBy("survey_month"))
    change = F.col("avg_satisfaction") - F.max("avg_satisfaction").over(
        prev_month_window
    )
    return monthly.select(
        "survey_month",
        "freq_score",
        "respondents",
        (F.col("respondents") / month_total).alias("share"),
        "avg_helpfulness",
        "avg_satisfaction",
        change.alias("satisfaction_change"),
    )


def _filter_scored(respondents: DataFrame) -> DataFrame:
    return respondents.filter(F.col("freq_score").isNotNull())
