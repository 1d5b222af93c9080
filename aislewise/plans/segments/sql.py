"""DuckDB SQL that builds the label index from the raw tables. K-means is not implemented in SQL."""

SEGMENTED_RESPONSES_CTES = """
complete AS (
    SELECT purchase_frequency, browsing_frequency, cart_completion_frequency FROM survey_responses
    WHERE purchase_frequency IS NOT NULL AND browsing_frequency IS NOT NULL
        AND cart_completion_frequency IS NOT NULL AND cart_abandonment_factors IS NOT NULL
        AND customer_reviews_importance IS NOT NULL AND recommendation_helpfulness IS NOT NULL
        AND shopping_satisfaction IS NOT NULL)"""

SURVEY_LABEL_INDEX_SQL = f"""
WITH {SEGMENTED_RESPONSES_CTES}
SELECT question, label, count(*) AS responses,
    (row_number() OVER (PARTITION BY question ORDER BY count(*) DESC, label) - 1)::DOUBLE
        AS label_index
FROM complete UNPIVOT (label FOR question IN (COLUMNS(*))) GROUP BY question, label
"""
