from collections import Counter

import numpy as np
import pytest

from aislewise.operators.frames import literal_frame
from aislewise.plans.survey import queries, recommendations, relationships
from aislewise.plans.survey.reason_model import OTHER_REASON, ReasonModel
from aislewise.plans.survey.scoring import (
    SCORED_ANSWERS,
    get_recommendation_respondents,
)
from aislewise.plans.survey.sql import score_ctes
from aislewise.sources.tables import load_table
from tests.support.plain_kmeans import compute_mode
from tests.support.tables import (
    assert_same_rows,
    make_raw_table,
    collect_rows,
    run_sql,
    read_parquet_records,
)

REASON_COLUMN = "cart_abandonment_factors"


def respondents(spark, *answers):
    """Build a respondents DataFrame from (frequency, helpfulness, satisfaction) tuples."""
    columns = (*SCORED_ANSWERS.values(), "shopping_satisfaction")
    records = [dict(zip(columns, values)) for values in answers]
    return get_recommendation_respondents(
        make_raw_table(spark, "survey_responses", records)
    )


def test_each_mean_uses_its_own_non_null_count(spark):
    survey = respondents(
        spark,
        ("Yes", "Yes", "n/a"),
        ("Yes", "Maybe", "4"),
        ("Yes", "No", "1"),
        ("Yes", None, "100"),
        ("No", "Maybe", "NaN"),
        ("yes", "Yes", "5"),
    )

    assert_same_rows(
        recommendations.compute_effectiveness(survey), [(2, 1.0, 2.5), (0, None, None)]
    )
    assert_same_rows(
        recommendations.count_respondents(survey), [(2, 3), (0, 1), (None, 1)]
    )


@pytest.mark.parametrize(
    ("baseline", "expected"),
    [
        ([], (2, 2, 0, None, None, None, None)),
        (["1"], (2, 2, 1, 3.0, None, None, None)),
    ],
)
def test_uplift_requires_one_baseline_row_and_confidence_interval_requires_two(
    spark, baseline, expected
):
    answers = [
        ("Yes", "No", "3"),
        ("Yes", "No", "5"),
        *(("No", "No", rating) for rating in baseline),
    ]

    assert collect_rows(recommendations.uplift(respondents(spark, *answers))) == [
        expected
    ]


def test_correlation_is_null_for_constant_column(spark):
    rows = [(0.1, float(n), None, 3) for n in range(100)]
    weighted_df = literal_frame(spark, rows, "a double, b double, c int, weight bigint")

    correlations = relationships.compute_correlations(weighted_df, "abc")

    assert_same_rows(
        correlations, [("a", "b", 300, None), ("a", "c", 0, None), ("b", "c", 0, None)]
    )


def test_association_is_zero_for_independent_and_one_for_identical_columns(spark):
    rows = [(x, x, y, "same") for x in "pq" for y in "uv"]
    survey = literal_frame(spark, rows, "a string, b string, c string, d string")

    associations = relationships.compute_associations(survey, "abcd").where(
        "question_a = 'a'"
    )

    expected = [
        ("b", 4, 2, 2, 4.0, 1.0),
        ("c", 4, 2, 2, 0.0, 0.0),
        ("d", 4, 2, 1, None, None),
    ]
    assert_same_rows(associations.drop("question_a"), expected)


def test_regression_matches_numpy_least_squares_on_full_dataset(spark, data_dir):
    features = [
        "freq_score",
        "helpfulness_score",
        "customer_reviews_importance",
        "rating_accuracy",
    ]
    scored = run_sql(f"WITH {score_ctes()} SELECT * FROM scored", data_dir).to_pandas()
    complete_rows = (
        scored[[*features, "shopping_satisfaction"]].dropna().to_numpy(float)
    )
    design_matrix = np.column_stack(
        [np.ones(len(complete_rows)), complete_rows[:, :-1]]
    )
    target = complete_rows[:, -1]
    coefficients = np.linalg.lstsq(design_matrix, target)[0]
    r_squared = 1 - np.var(target - design_matrix @ coefficients) / np.var(target)

    fitted_terms = zip(["intercept", *features], coefficients)
    expected = [
        (term, value, len(complete_rows), r_squared) for term, value in fitted_terms
    ]
    assert_same_rows(queries.satisfaction_regression(spark, data_dir), expected)


def test_regression_handles_collinear_constant_and_empty_inputs(spark):
    rows = [(float(n), 2.0 * n, 0.1, 1.0 + 4 * n, 1) for n in range(50)]
    schema = "x double, twice double, constant double, y double, weight bigint"
    weighted_df = literal_frame(spark, rows, schema)

    collinear_fit = relationships.fit_linear_regression(
        weighted_df, "y", ["x", "twice", "constant"]
    )
    constant_target_fit = relationships.fit_linear_regression(
        weighted_df, "constant", ["x"]
    )

    expected = {"intercept": 1.0, "x": 2.0, "twice": 1.0, "constant": 0.0}
    assert_same_rows(collinear_fit, [(*term, 50, 1.0) for term in expected.items()])
    assert_same_rows(
        constant_target_fit, [("intercept", 0.1, 50, None), ("x", 0.0, 50, None)]
    )
    assert (
        relationships.fit_linear_regression(weighted_df.limit(0), "y", ["x"]).count()
        == 0
    )


@pytest.mark.parametrize("tables", ["small_tables", "sample_tables"])
def test_reason_model_outperforms_majority_class_per_purchase_frequency(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    training = [
        r
        for r in read_parquet_records(data_dir, "survey_responses")
        if r[REASON_COLUMN] is not None
    ]
    counts = Counter(response[REASON_COLUMN] for response in training)
    top_reasons = sorted(counts, key=lambda reason: (-counts[reason], reason))[:5]

    def get_label(response):
        return (
            response[REASON_COLUMN]
            if response[REASON_COLUMN] in (*top_reasons, None)
            else OTHER_REASON
        )

    def get_majority_class(frequency):
        cohort = [
            r
            for r in training
            if frequency is not None and r["purchase_frequency"] == frequency
        ]
        return compute_mode(map(get_label, cohort or training))

    rows = collect_rows(queries.abandonment_reason_model(spark, data_dir))

    next_wave = read_parquet_records(data_dir, "survey_next_wave")
    assert_same_rows(
        [row[:2] for row in rows], [(r["response_id"], get_label(r)) for r in next_wave]
    )
    assert all(
        predicted in (*top_reasons, OTHER_REASON) and 1 / 6 <= p <= 1
        for _, _, predicted, p in rows
    )
    baseline = {
        frequency: get_majority_class(frequency)
        for frequency in {r["purchase_frequency"] for r in next_wave}
    }
    baseline_correct = sum(
        get_label(r) == baseline[r["purchase_frequency"]] for r in next_wave
    )
    assert (
        sum(actual == predicted for _, actual, predicted, _ in rows) > baseline_correct
    )


@pytest.mark.parametrize("reason", ["Too dear", OTHER_REASON, None])
def test_reason_model_handles_single_class_or_no_labels(spark, awkward_tables, reason):
    model = ReasonModel.fit(
        make_raw_table(spark, "survey_responses", [{REASON_COLUMN: reason}])
    )

    predictions = model.predict(load_table(spark, awkward_tables, "survey_next_wave"))

    distinct_predictions = predictions.select(
        "predicted_reason", "probability"
    ).distinct()
    assert collect_rows(distinct_predictions) == [(reason or OTHER_REASON, 1.0)]


@pytest.mark.parametrize("ratings", [["1", "4d"], ["1", "4d", "n/a"]])
def test_schema_inference_does_not_coerce_non_numeric_ratings(spark, tmp_path, ratings):
    answers = {
        "personalized_recommendation_frequency": "No",
        "recommendation_helpfulness": "Yes",
    }
    records = [
        {**answers, "response_id": 0, "shopping_satisfaction": rating}
        for rating in ratings
    ]
    survey = make_raw_table(spark, "survey_responses", records)
    survey.write.parquet(str(tmp_path / "survey_responses.parquet"))

    assert collect_rows(queries.recommendation_effectiveness(spark, str(tmp_path))) == [
        (0, 2.0, 1.0)
    ]
