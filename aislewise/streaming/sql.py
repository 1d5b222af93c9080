"""DuckDB queries over the raw tables that compute each streaming job's expected final output."""

from aislewise.functions.sql import utc_sql
from aislewise.plans.cart.sql import CART_ABANDONMENT_BATCH_SQL, EVENT_CTES, event_ctes
from aislewise.plans.landing.sql import FILE_CTES, feed_records_sql
from aislewise.plans.supply.sql import INVENTORY_CTES, UPDATE_CTES, clean_orders_sql
from aislewise.plans.survey.sql import BOTH_WAVES, score_ctes
from aislewise.sources.feeds import ORDERS

CART_ABANDONMENT_STREAM_SQL = CART_ABANDONMENT_BATCH_SQL

CART_ABANDONMENT_RESTART_SQL = f"""
WITH {EVENT_CTES}
SELECT abandonment_reason,
    count(*) FILTER (enqueued_time < (SELECT max(enqueued_time) - INTERVAL 168 HOURS FROM parsed))
        AS count_at_stop,
    count(*) AS count
FROM parsed GROUP BY abandonment_reason
"""

CART_DEDUP_STREAM_SQL = f"""
WITH {EVENT_CTES}
SELECT abandonment_reason, count(DISTINCT (partition_id, sequence_number)) AS count
FROM parsed GROUP BY ALL
"""

ABANDONMENT_HOURLY_STREAM_SQL = f"""
WITH {EVENT_CTES}
SELECT date_trunc('hour', enqueued_time) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, abandonment_reason, count(*) AS count
FROM parsed GROUP BY ALL
"""

ABANDONMENT_CLOSED_WINDOWS_STREAM_SQL = f"""
SELECT * FROM ({ABANDONMENT_HOURLY_STREAM_SQL})
WHERE window_end <= (SELECT {utc_sql("max(enqueued_time)")} - INTERVAL 6 HOURS FROM cart_events)
"""

CART_DEAD_LETTER_STREAM_SQL = f"""
WITH {EVENT_CTES}
SELECT partition_id, sequence_number, publisher,
    CASE WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
         WHEN object IS NULL THEN 'not_an_object'
         WHEN (object ->> 'abandonment_reason') IS NULL THEN 'no_reason' END AS problem,
    coalesce(octet_length(body), 0)::INTEGER AS body_bytes
FROM bodies WHERE problem IS NOT NULL
"""

RECOMMENDATION_EFFECTIVENESS_STREAM_SQL = f"""
WITH {score_ctes(BOTH_WAVES)}
SELECT freq_score, count(*) AS respondents, avg(helpfulness_score) AS avg_helpfulness,
    avg(shopping_satisfaction) AS avg_satisfaction
FROM answered WHERE freq_score IS NOT NULL GROUP BY ALL
"""

ORDER_STATUS_STREAM_SQL = f"""
WITH {UPDATE_CTES}
SELECT warehouse, status, count(*) AS orders, sum(order_qty)::BIGINT AS units,
    count(*) FILTER (delivery_time_days > 5) AS delayed_orders
FROM latest_updates GROUP BY ALL
"""

REORDER_ALERT_STREAM_SQL = f"""
WITH {INVENTORY_CTES}
SELECT inventory_id, warehouse, product, stock_level, reorder_level,
    reorder_level::BIGINT - stock_level AS shortfall
FROM current_lots WHERE stock_level < reorder_level
"""

CURATE_ORDER_FILES_STREAM_SQL = f"""
WITH {FILE_CTES},
delivered AS (SELECT * FROM ({feed_records_sql(ORDERS)}) SEMI JOIN latest_files USING (file_id))
{clean_orders_sql("delivered")}
"""

CART_ARCHIVE_COMPACTION_SQL = f"""
WITH firsts AS (
    SELECT * FROM cart_deliveries QUALIFY row_number() OVER (
        PARTITION BY partition_id, sequence_number ORDER BY arrived_at, delivery_id) = 1),
{event_ctes("firsts")}
SELECT partition_id, sequence_number, parsed.enqueued_time::DATE AS event_date,
    parsed.enqueued_time,
    {utc_sql("arrived_at")} AS arrived_at,
    parsed.* EXCLUDE (partition_id, sequence_number, enqueued_time)
FROM parsed JOIN firsts USING (partition_id, sequence_number)
"""
