"""Reference DuckDB SQL for the survey queries, run against the raw tables."""

from itertools import combinations

from aislewise.functions.sql import number_sql, score_sql, utc_sql
from aislewise.plans.survey.relationships import CATEGORICAL_QUESTIONS, MEASURES
from aislewise.sources.feeds import SURVEY

BOTH_WAVES = "(SELECT * FROM survey_responses UNION ALL SELECT * FROM survey_next_wave)"


def score_ctes(source: str = "survey_responses") -> str:
    """Build CTEs ``scored`` (all responses) and ``answered`` (both recommendation answers set)."""
    return f"""
scored AS (
    SELECT * REPLACE (
        {number_sql("customer_reviews_importance")} AS customer_reviews_importance,
        {number_sql("shopping_satisfaction")} AS shopping_satisfaction,
        {number_sql("rating_accuracy")} AS rating_accuracy),
        {score_sql("personalized_recommendation_frequency")} AS freq_score,
        {score_sql("recommendation_helpfulness")} AS helpfulness_score
    FROM {source}),
answered AS (
    SELECT * FROM scored
    WHERE personalized_recommendation_frequency IS NOT NULL
        AND recommendation_helpfulness IS NOT NULL)"""


RECOMMENDATION_EFFECTIVENESS_SQL = f"""
WITH {score_ctes()}
SELECT freq_score, avg_helpfulness, avg_satisfaction
FROM (SELECT freq_score, avg(helpfulness_score) AS avg_helpfulness FROM answered GROUP BY ALL)
JOIN (SELECT freq_score, avg(shopping_satisfaction) AS avg_satisfaction FROM answered GROUP BY ALL)
    USING (freq_score)
"""

RECOMMENDATION_SCORES_SQL = f"""
WITH {score_ctes()}
SELECT response_id, freq_score, helpfulness_score, shopping_satisfaction, rating_accuracy
FROM answered
"""

RECOMMENDATION_RESPONDENT_COUNTS_SQL = f"""
WITH {score_ctes()} SELECT freq_score, count(*) AS count FROM answered GROUP BY ALL
"""

RECOMMENDATION_CROSSTAB_SQL = f"""
WITH {score_ctes()}
SELECT freq_score,
    count(*) FILTER (helpfulness_score = 0) AS helpful_no,
    count(*) FILTER (helpfulness_score = 1) AS helpful_sometimes,
    count(*) FILTER (helpfulness_score = 2) AS helpful_yes,
    count(*) FILTER (helpfulness_score IS NULL) AS helpful_other,
    avg(shopping_satisfaction) FILTER (helpfulness_score = 0) AS satisfaction_no,
    avg(shopping_satisfaction) FILTER (helpfulness_score = 1) AS satisfaction_sometimes,
    avg(shopping_satisfaction) FILTER (helpfulness_score = 2) AS satisfaction_yes
FROM answered WHERE freq_score IS NOT NULL GROUP BY ALL
"""

RECOMMENDATION_UPLIFT_SQL = f"""
WITH {score_ctes()},
levels AS (
    SELECT freq_score, count(*) AS n, avg(shopping_satisfaction) AS mean,
        var_samp(shopping_satisfaction) AS variance
    FROM answered WHERE shopping_satisfaction IS NOT NULL GROUP BY ALL)
SELECT this.freq_score, this.n AS respondents, coalesce(base.n, 0) AS baseline_respondents,
    this.mean - base.mean AS uplift,
    sqrt(this.variance / this.n + base.variance / base.n) AS std_error,
    uplift - 1.96 * std_error AS ci_low, uplift + 1.96 * std_error AS ci_high
FROM levels AS this LEFT JOIN levels AS base ON base.freq_score = 0
WHERE this.freq_score > 0
"""

RECOMMENDATION_ADJUSTED_SATISFACTION_SQL = f"""
WITH {score_ctes()},
stratified AS (
    SELECT freq_score, shopping_satisfaction, (purchase_frequency, browsing_frequency) AS stratum,
        count(*) OVER (PARTITION BY stratum) / count(*) OVER (PARTITION BY stratum, freq_score)
            AS weight
    FROM answered
    WHERE freq_score IS NOT NULL AND shopping_satisfaction IS NOT NULL
        AND purchase_frequency IS NOT NULL AND browsing_frequency IS NOT NULL
    QUALIFY count(DISTINCT freq_score) OVER (PARTITION BY stratum) = 3)
SELECT freq_score, count(DISTINCT stratum) AS strata, count(*) AS respondents,
    avg(shopping_satisfaction) AS raw_satisfaction,
    sum(weight * shopping_satisfaction) / sum(weight) AS adjusted_satisfaction
FROM stratified GROUP BY ALL
"""

RECOMMENDATION_MONTHLY_TREND_SQL = f"""
WITH {score_ctes(BOTH_WAVES)},
monthly AS (
    SELECT date_trunc('month', {utc_sql("submitted_at")})::DATE AS survey_month, freq_score,
        count(*) AS respondents, count(*) / sum(count(*)) OVER (PARTITION BY survey_month) AS share,
        avg(helpfulness_score) AS avg_helpfulness, avg(shopping_satisfaction) AS avg_satisfaction
    FROM answered WHERE freq_score IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY survey_month, freq_score)
SELECT this.*, this.avg_satisfaction - past.avg_satisfaction AS satisfaction_change
FROM monthly AS this LEFT JOIN monthly AS past
    ON past.freq_score = this.freq_score
    AND past.survey_month = this.survey_month - INTERVAL 1 MONTH
"""

RECOMMENDATION_WAVE_COMPARISON_SQL = f"""
SELECT *, new_helpfulness - old_helpfulness AS helpfulness_change,
    new_satisfaction - old_satisfaction AS satisfaction_change
FROM (
    WITH {score_ctes("survey_responses")}
    SELECT freq_score, avg(helpfulness_score) AS old_helpfulness,
        avg(shopping_satisfaction) AS old_satisfaction
    FROM answered GROUP BY ALL)
JOIN (
    WITH {score_ctes("survey_next_wave")}
    SELECT freq_score, avg(helpfulness_score) AS new_helpfulness,
        avg(shopping_satisfaction) AS new_satisfaction
    FROM answered GROUP BY ALL) USING (freq_score)
"""

SURVEY_REPEATED_FORMS_SQL = f"""
SELECT response_id,
    min(response_id) OVER (PARTITION BY submitted_at, {", ".join(SURVEY.columns)}) AS original_id,
    {utc_sql("submitted_at")} AS submitted_at
FROM survey_responses WHERE submitted_at IS NOT NULL QUALIFY response_id > original_id
"""

SURVEY_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{question}' AS question,
    coalesce(sum(n) FILTER (label IS NULL), 0)::BIGINT AS null_answers,
    coalesce(sum(n) FILTER (trim(label, ' ') = ''), 0)::BIGINT AS blank_answers,
    count(label) AS distinct_labels, count(DISTINCT lower(trim(label, ' '))) AS folded_labels,
    first(label ORDER BY n DESC, label) FILTER (label IS NOT NULL) AS top_label,
    coalesce(max(n) FILTER (label IS NOT NULL), 0) AS top_count
FROM (SELECT {question} AS label, count(*) AS n FROM survey_responses GROUP BY ALL)"""
    for question in SURVEY.columns
)

SURVEY_WAVE_DRIFT_SQL = " UNION ALL ".join(f"""
SELECT '{question}' AS question, coalesce(sum(old_n), 0)::BIGINT AS old_answers,
    coalesce(sum(new_n), 0)::BIGINT AS new_answers,
    count(*) FILTER (old_n IS NULL) AS unseen_labels,
    coalesce(sum(new_n) FILTER (old_n IS NULL), 0)::BIGINT AS unseen_answers,
    sum(abs(new_share - old_share)) / 2 AS drift
FROM (
    SELECT *, coalesce(old_n, 0) / sum(old_n) OVER () AS old_share,
        coalesce(new_n, 0) / sum(new_n) OVER () AS new_share
    FROM (SELECT {question} AS label, count(*) AS old_n FROM survey_responses GROUP BY ALL)
    FULL JOIN (SELECT {question} AS label, count(*) AS new_n FROM survey_next_wave GROUP BY ALL)
        USING (label)
    WHERE label IS NOT NULL)""" for question in SURVEY.columns)

SURVEY_SCORE_CORRELATIONS_SQL = f"WITH {score_ctes()}" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS responses,
    CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM scored WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted(MEASURES), 2)
)

SURVEY_ANSWER_ASSOCIATION_SQL = " UNION ALL ".join(f"""(
WITH cells AS (
    SELECT {a} AS a, {b} AS b, count(*) AS n FROM survey_responses
    WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL),
every_cell AS (
    SELECT a, b, coalesce(n, 0) AS observed, total_a * total_b / total AS expected
    FROM (SELECT a, sum(n) AS total_a, sum(sum(n)) OVER () AS total FROM cells GROUP BY a)
    JOIN (SELECT b, sum(n) AS total_b, sum(sum(n)) OVER () AS total FROM cells GROUP BY b)
        USING (total)
    LEFT JOIN cells USING (a, b))
SELECT '{a}' AS question_a, '{b}' AS question_b, coalesce(sum(observed), 0)::BIGINT AS responses,
    count(DISTINCT a) AS labels_a, count(DISTINCT b) AS labels_b,
    CASE WHEN least(labels_a, labels_b) > 1 THEN sum((observed - expected) ** 2 / expected) END
        AS chi_square,
    sqrt(chi_square / (responses * (least(labels_a, labels_b) - 1))) AS cramers_v
FROM every_cell)""" for a, b in combinations(CATEGORICAL_QUESTIONS, 2))
