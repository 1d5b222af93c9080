"""DuckDB reference SQL for the dashboard serving metrics, run against the raw tables."""

from aislewise.plans.segments.sql import SEGMENTED_RESPONSES_CTES
from aislewise.plans.survey.sql import RECOMMENDATION_EFFECTIVENESS_SQL

SHOPPER_REPORTS_REFRESH_SQL = f"""
WITH {SEGMENTED_RESPONSES_CTES}, effectiveness AS ({RECOMMENDATION_EFFECTIVENESS_SQL})
SELECT 'abandonment' AS report, cart_abandonment_factors AS item, count(*)::DOUBLE AS metric
FROM survey_responses GROUP BY ALL
UNION ALL SELECT 'helpfulness', freq_score::VARCHAR, avg_helpfulness FROM effectiveness
UNION ALL SELECT 'satisfaction', freq_score::VARCHAR, avg_satisfaction FROM effectiveness
UNION ALL SELECT 'segments', 'rows', count(*) FROM complete
UNION ALL SELECT 'segments', 'segments', least(count(*), 3) FROM (SELECT DISTINCT * FROM complete)
"""
