"""Correlation, association and regression statistics for survey answers."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import exact_product
from aislewise.operators.frames import literal_frame
from aislewise.operators.joins import Lookup
from aislewise.plans.survey.scoring import SCORED_ANSWERS, with_scores
from aislewise.sources.feeds import RATINGS
from aislewise.workspace import materialize

Pair = tuple[str, str]

MEASURES = (*SCORED_ANSWERS, *RATINGS)

CATEGORICAL_QUESTIONS = (
    "browsing_frequency",
    "cart_abandonment_factors",
    "cart_completion_frequency",
    "personalized_recommendation_frequency",
    "purchase_frequency",
    "recommendation_helpfulness",
)


def count_measure_combinations(survey: DataFrame) -> DataFrame:
    """Count the responses for each combination of the five measures, as a ``weight`` column.

    There are few distinct combinations, so parsing the values and computing statistics on the
    result is negligible compared with this single scan.
    """
    answer_counts = survey.groupBy(*SCORED_ANSWERS.values(), *RATINGS).agg(
        F.count("*").alias("weight")
    )
    return materialize(with_scores(answer_counts).select(*MEASURES, "weight"))


def compute_correlations(
    counts: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the weighted Pearson correlation of each measure pair, dropping nulls pairwise."""
    pairs = list(combinations(sorted(measures), 2))
    a, b = F.col("a"), F.col("b")
    pair_values = _explode_pairs(counts, pairs)
    pair_means = pair_values.groupBy("pair").agg(
        _weighted_mean(a).alias("mean_a"), _weighted_mean(b).alias("mean_b")
    )
    dev_a = a - F.col("mean_a")
    dev_b = b - F.col("mean_b")
    coefficient = F.try_divide(
        _weighted_mean(dev_a * dev_b),
        F.sqrt(_weighted_mean(dev_a**2) * _weighted_mean(dev_b**2)),
    )
    correlations = (
        pair_values.join(F.broadcast(pair_means), "pair")
        .groupBy("pair")
        .agg(
            F.sum("weight").alias("responses"),
            F.when(_is_non_constant(a) & _is_non_constant(b), coefficient).alias(
                "correlation"
            ),
        )
    )
    return _fill_missing_pairs(correlations, pairs, "measure").fillna({"responses": 0})


def compute_associations(
    survey: DataFrame, questions: Sequence[str] = CATEGORICAL_QUESTIONS
) -> DataFrame:
    """Compute chi-square and Cramer's V for each question pair, dropping nulls pairwise.

    The contingency tables are sparse: only observed cells are built. Each empty cell contributes
    its expected count to chi-square, so their combined contribution is the total count minus the
    expected counts of the observed cells.
    """
    pairs = list(combinations(questions, 2))
    cells = _build_contingency_cells(survey, pairs)
    responses = F.col("responses")
    marginal_product = exact_product(F.col("total_a"), F.col("total_b"))
    expected = marginal_product.cast("double") / responses
    empty_cell_products = exact_product(responses, responses) - F.sum(marginal_product)
    chi_square_terms = cells.groupBy("pair", "responses", "labels_a", "labels_b").agg(
        F.sum((F.col("weight") - expected) ** 2 / expected).alias("in_filled_cells"),
        (empty_cell_products.cast("double") / responses).alias("in_empty_cells"),
    )
    min_dof = F.least("labels_a", "labels_b") - 1
    chi_square = F.when(min_dof > 0, F.col("in_filled_cells") + F.col("in_empty_cells"))
    count_columns = ["responses", "labels_a", "labels_b"]
    return (
        _fill_missing_pairs(chi_square_terms, pairs, "question")
        .select(
            "question_a", "question_b", *count_columns, chi_square.alias("chi_square")
        )
        .withColumn(
            "cramers_v", F.sqrt(F.try_divide(F.col("chi_square") / responses, min_dof))
        )
        .fillna(0, count_columns)
    )


def fit_linear_regression(
    counts: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit weighted least squares with an intercept. Return one row per term, or none if no data.

    Spark computes the means and covariances; only the small normal equations are solved on the
    driver. If the predictors are collinear, the solution with the smallest standardised
    coefficients is returned.
    """
    schema = "term string, coefficient double, responses bigint, r_squared double"
    complete_cases = counts.dropna(subset=[*predictors, target])
    columns = [F.col(name) for name in (*predictors, target)]
    mean_exprs = (
        F.when(_is_non_constant(column), _weighted_mean(column)).otherwise(
            F.min(column)
        )
        for column in columns
    )
    responses, *means = complete_cases.select(F.sum("weight"), *mean_exprs).first()
    if not responses:
        return literal_frame(counts.sparkSession, [], schema)
    centred = [column - mean for column, mean in zip(columns, means)]
    covariance = complete_cases.select(
        *(F.array(*(_weighted_mean(x * y) for y in centred)) for x in centred)
    )
    slopes, r_squared = _solve_normal_equations(np.array(list(covariance.first())))
    coefficients = [means[-1] - slopes @ means[:-1], *slopes]
    terms = [
        (term, float(coefficient), responses, r_squared)
        for term, coefficient in zip(["intercept", *predictors], coefficients)
    ]
    return literal_frame(counts.sparkSession, terms, schema)


def _weighted_mean(column: Column) -> Column:
    return F.sum(column * F.col("weight")) / F.sum("weight")


def _is_non_constant(column: Column) -> Column:
    """Check that min < max, since the floating-point variance of a constant may not be 0."""
    return F.min(column) < F.max(column)


def _explode_pairs(counts: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Explode each weighted row into ``a`` and ``b`` values per ``pair`` index, dropping nulls."""
    pair_structs = F.array(
        *(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs)
    )
    exploded = counts.select(
        "weight", F.posexplode(pair_structs).alias("pair", "values")
    )
    return exploded.select("pair", "values.*", "weight").dropna()


def _fill_missing_pairs(
    pair_stats: DataFrame, pairs: Sequence[Pair], prefix: str
) -> DataFrame:
    """Replace the ``pair`` index with its two names, adding a null row for pairs without data."""
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    schema = f"pair int, {prefix}_a string, {prefix}_b string"
    pair_names = literal_frame(pair_stats.sparkSession, indexed_pairs, schema)
    return pair_names.join(F.broadcast(pair_stats), "pair", "left").drop("pair")


def _build_contingency_cells(survey: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Build each pair's non-empty contingency cells, with marginal totals and table dimensions."""
    # Aggregate identical responses first, so that only distinct ones are exploded for each pair.
    questions = sorted({name for pair in pairs for name in pair})
    answer_counts = survey.groupBy(*questions).agg(F.count("*").alias("weight"))
    cells = materialize(
        _explode_pairs(answer_counts, pairs)
        .groupBy("pair", "a", "b")
        .agg(F.sum("weight").alias("weight"))
    )
    marginals = Lookup.of(
        cells.unpivot(["pair", "weight"], ["a", "b"], "side", "label")
        .groupBy("pair", "side", "label")
        .agg(F.sum("weight").alias("total"))
    )
    for side in ("a", "b"):
        side_marginals = marginals.narrowed(
            F.col("side") == side,
            "pair",
            F.col("label").alias(side),
            F.col("total").alias(f"total_{side}"),
        )
        cells = side_marginals.join_to(cells, ["pair", side], "inner")
    is_side_a = F.col("side") == "a"
    table_sizes = marginals.table.groupBy("pair").agg(
        F.sum(F.when(is_side_a, F.col("total"))).alias("responses"),
        F.count_if(is_side_a).alias("labels_a"),
        F.count_if(~is_side_a).alias("labels_b"),
    )
    return cells.join(F.broadcast(table_sizes), "pair")


def _solve_normal_equations(covariance: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Return the slopes and R-squared from a covariance matrix with the target variable last."""
    target_covariance = covariance[:-1, -1]
    target_variance = covariance[-1, -1]
    scale = np.sqrt(np.diag(covariance)[:-1])
    scale[scale == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(correlation, target_covariance / scale, rcond=1e-10)[0] / scale
    )
    return slopes, (
        float(slopes @ target_covariance / target_variance) if target_variance else None
    )
