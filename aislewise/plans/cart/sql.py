"""DuckDB reference SQL for the cart abandonment queries, run against the raw tables."""

from aislewise.functions.sql import number_sql, normalize_text_sql, utc_sql


def event_ctes(source_table: str) -> str:
    """Build CTEs that decode and parse message bodies from a table with the cart message schema."""
    return f"""
bodies AS (
    SELECT *, TRY(decode(body)) AS text,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS object
    FROM {source_table}),
parsed AS (
    SELECT partition_id, sequence_number, {utc_sql("enqueued_time")} AS enqueued_time, publisher,
        object ->> 'purchase_frequency' AS purchase_frequency,
        object ->> 'browsing_frequency' AS browsing_frequency,
        object ->> 'cart_completion' AS cart_completion,
        object ->> 'abandonment_reason' AS abandonment_reason,
        object ->> 'satisfaction' AS satisfaction
    FROM bodies),
with_reason AS (SELECT * FROM parsed WHERE abandonment_reason IS NOT NULL)"""


EVENT_CTES = event_ctes("cart_events")

PUBLISH_SURVEY_EVENTS_SQL = """
SELECT response_id, json_object(
    'purchase_frequency', purchase_frequency,
    'browsing_frequency', browsing_frequency,
    'cart_completion', cart_completion_frequency,
    'abandonment_reason', cart_abandonment_factors,
    'satisfaction', shopping_satisfaction)::VARCHAR AS body
FROM survey_responses
"""

PARSE_CART_EVENTS_SQL = f"WITH {EVENT_CTES} SELECT * FROM parsed"

CART_ABANDONMENT_BATCH_SQL = f"""
WITH {EVENT_CTES} SELECT abandonment_reason, count(*) AS count FROM parsed GROUP BY ALL
"""

TOP_ABANDONMENT_REASONS_SQL = f"""
WITH {EVENT_CTES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, abandonment_reason))::INTEGER AS reason_rank,
    abandonment_reason, count(*) AS count, count(*) / sum(count(*)) OVER () AS share,
    avg({number_sql("satisfaction")}) AS avg_satisfaction
FROM with_reason GROUP BY abandonment_reason QUALIFY reason_rank <= 10
"""

TOP_REASONS_PER_PUBLISHER_SQL = f"""
WITH {EVENT_CTES}
SELECT publisher,
    (row_number() OVER (PARTITION BY publisher ORDER BY n DESC, abandonment_reason))::INTEGER
        AS reason_rank,
    abandonment_reason, n AS count, n / sum(n) OVER (PARTITION BY publisher) AS share,
    share / (sum(n) OVER (PARTITION BY abandonment_reason) / sum(n) OVER ()) AS lift
FROM (SELECT publisher, abandonment_reason, count(*) AS n FROM with_reason GROUP BY ALL)
QUALIFY reason_rank <= 3
"""

ABANDONMENT_REASON_VARIANTS_SQL = f"""
WITH {EVENT_CTES},
texts AS (
    SELECT abandonment_reason AS text, count(*) AS n FROM with_reason GROUP BY ALL)
SELECT {normalize_text_sql("text")} AS reason_key,
    sum(n)::BIGINT AS count, count(*) AS spellings,
    first(text ORDER BY n DESC, text) AS usual_spelling
FROM texts WHERE reason_key NOT IN ('', 'nan') GROUP BY ALL
"""

STREAM_VS_SURVEY_REASONS_SQL = f"""
WITH {EVENT_CTES},
stated AS (
    SELECT cart_abandonment_factors AS abandonment_reason, count(*) AS n
    FROM survey_responses WHERE cart_abandonment_factors IS NOT NULL GROUP BY ALL),
live AS (SELECT abandonment_reason, count(*) AS n FROM with_reason GROUP BY ALL)
SELECT abandonment_reason, coalesce(stated.n, 0) AS survey_count,
    coalesce(live.n, 0) AS stream_count, survey_count / sum(stated.n) OVER () AS survey_share,
    stream_count / sum(live.n) OVER () AS stream_share,
    stream_share / nullif(survey_share, 0) AS share_ratio
FROM stated FULL JOIN live USING (abandonment_reason)
"""

ABANDONMENT_DAILY_TREND_SQL = f"""
WITH {EVENT_CTES}
SELECT event_date, abandonment_reason, n AS count,
    n / sum(n) OVER (PARTITION BY event_date) AS share,
    (sum(n) OVER (
        PARTITION BY abandonment_reason ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
    )::BIGINT AS count_7d
FROM (
    SELECT enqueued_time::DATE AS event_date, abandonment_reason, count(*) AS n
    FROM parsed GROUP BY ALL)
"""

ABANDONMENT_WEEKLY_MOVERS_SQL = f"""
WITH {EVENT_CTES},
ranked AS (
    SELECT week_start,
        (row_number() OVER (PARTITION BY week_start ORDER BY n DESC, abandonment_reason))::INTEGER
            AS reason_rank,
        abandonment_reason, n AS count
    FROM (
        SELECT date_trunc('week', enqueued_time)::DATE AS week_start, abandonment_reason,
            count(*) AS n
        FROM with_reason GROUP BY ALL))
SELECT this.*, past.reason_rank AS previous_rank, coalesce(past.count, 0) AS previous_count
FROM ranked AS this LEFT JOIN ranked AS past
    ON past.abandonment_reason = this.abandonment_reason AND past.week_start = this.week_start - 7
WHERE this.reason_rank <= 10
"""

ABANDONMENT_SPIKE_DAYS_SQL = f"""
WITH {EVENT_CTES},
daily AS (
    SELECT enqueued_time::DATE AS event_date, abandonment_reason, count(*) AS n
    FROM with_reason GROUP BY ALL),
compared AS (
    SELECT *, sum(n) OVER (PARTITION BY event_date) AS total,
        coalesce(sum(n) OVER (PARTITION BY abandonment_reason ORDER BY event_date
            RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS prior_n,
        sum(n) OVER (ORDER BY event_date
            RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_total
    FROM daily)
SELECT event_date, abandonment_reason, n AS count, n / total AS share,
    prior_n / prior_total AS baseline_share
FROM compared WHERE n >= 5 AND 20 * n >= total AND n * prior_total >= 2 * prior_n * total
"""

ABANDONMENT_SHOPPER_CUBE_SQL = f"""
WITH {EVENT_CTES},
per_reason AS (
    SELECT grouping(purchase_frequency, browsing_frequency, cart_completion)::INTEGER AS rolled_up,
        purchase_frequency, browsing_frequency, cart_completion, abandonment_reason AS reason,
        count(*) AS n, sum(rating) AS rating_sum, count(rating) AS ratings
    FROM (SELECT *, {number_sql("satisfaction")} AS rating FROM parsed)
    GROUP BY abandonment_reason, CUBE (purchase_frequency, browsing_frequency, cart_completion))
SELECT rolled_up, purchase_frequency, browsing_frequency, cart_completion,
    sum(n)::BIGINT AS messages, sum(rating_sum) / sum(ratings) AS avg_satisfaction,
    first(reason ORDER BY n DESC, reason) FILTER (reason IS NOT NULL) AS top_reason,
    coalesce(max(n) FILTER (reason IS NOT NULL), 0) AS top_reason_count
FROM per_reason GROUP BY ALL
"""

ABANDONMENT_DRIVER_RULES_SQL = f"""
WITH {EVENT_CTES},
conditions AS (
    SELECT if(subset & 8 > 0, purchase_frequency, NULL) AS a,
        if(subset & 4 > 0, browsing_frequency, NULL) AS b,
        if(subset & 2 > 0, cart_completion, NULL) AS c,
        if(subset & 1 > 0, satisfaction, NULL) AS d, abandonment_reason, subset
    FROM (SELECT *, unnest(range(1, 16)) AS subset FROM with_reason)),
rules AS (
    SELECT a, b, c, d, abandonment_reason, count(*) AS support,
        sum(count(*)) OVER (PARTITION BY a, b, c, d) AS matching
    FROM conditions WHERE list_count([a, b, c, d]) = bit_count(subset)
    GROUP BY a, b, c, d, abandonment_reason),
overall AS (
    SELECT abandonment_reason, count(*) AS n, sum(count(*)) OVER () AS total
    FROM with_reason GROUP BY abandonment_reason)
SELECT a AS purchase_frequency, b AS browsing_frequency, c AS cart_completion, d AS satisfaction,
    abandonment_reason, support, support / matching AS confidence, confidence / (n / total) AS lift
FROM rules JOIN overall USING (abandonment_reason)
WHERE 100 * support >= total AND support * total > matching * n
"""

CART_DELIVERY_AUDIT_SQL = """
WITH numbered AS (
    SELECT partition_id, sequence_number, count(*) AS copies,
        sequence_number - 1
            - lag(sequence_number) OVER (PARTITION BY partition_id ORDER BY sequence_number) AS gap
    FROM cart_events GROUP BY partition_id, sequence_number)
SELECT partition_id, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
    sum(copies - 1)::BIGINT AS redeliveries, min(sequence_number) AS first_sequence,
    max(sequence_number) AS last_sequence, count(*) FILTER (gap > 0) AS gaps,
    coalesce(sum(gap), 0)::BIGINT AS missing_messages, coalesce(max(gap), 0) AS longest_gap
FROM numbered GROUP BY ALL
"""

CART_SENDER_RETRIES_SQL = """
WITH sent AS (
    SELECT publisher, instant - lag(instant) OVER same_body AS pause,
        count(*) OVER (same_body RANGE BETWEEN 660000000 PRECEDING AND 600000000 PRECEDING)
            AS control
    FROM (SELECT DISTINCT *, epoch_us(enqueued_time) AS instant FROM cart_events)
    WINDOW same_body AS (PARTITION BY publisher, body ORDER BY instant))
SELECT publisher, count(*) AS messages, count(*) FILTER (pause <= 60000000) AS repeats,
    count(*) FILTER (control > 0) AS chance_repeats,
    greatest(repeats - chance_repeats, 0) / (1 - chance_repeats / count(*)) AS retries,
    retries / count(*) AS retry_rate
FROM sent GROUP BY publisher
"""

CART_ARRIVAL_LATENESS_SQL = f"""
WITH timed AS (
    SELECT date_diff('hour', {utc_sql("enqueued_time")}, {utc_sql("arrived_at")}) AS delay,
        row_number() OVER (
            PARTITION BY partition_id, sequence_number ORDER BY arrived_at, delivery_id) AS copy
    FROM cart_deliveries WHERE arrived_at >= enqueued_time),
delays AS (
    SELECT delay AS delay_hours, count(*) AS deliveries, count(*) FILTER (copy = 1) AS messages
    FROM timed GROUP BY delay),
losses AS (
    SELECT *, (SELECT count(*) FROM timed WHERE delay > delay_hours) AS dropped_deliveries,
        (SELECT count(*) FROM timed WHERE delay > delay_hours AND copy = 1) AS lost_messages
    FROM delays)
SELECT *, lost_messages / sum(messages) OVER () AS lost_share FROM losses
"""
