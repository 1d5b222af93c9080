"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(html)::BIGINT AS payload_bytes,
    array_to_string(list_transform(range(32), lambda digit:
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + ('0b' || substr(bits, 1 + 5 * digit, 5))::INT, 1)
    ), '') AS payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
"""
