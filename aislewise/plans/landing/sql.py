"""DuckDB reference SQL for the landing zone queries, run against the raw tables."""

from aislewise.sources.feeds import FEEDS, SURVEY, Feed

_FIELD = """(?:"(?:[^"]|"")*"?)?[^,]*"""
_CLOSED_FIELD = """(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)"""
_FEED_ROWS = ", ".join(f"('{feed.name}', {list(feed.columns)})" for feed in FEEDS)

FILE_CTES = rf"""
feeds(feed, columns) AS (VALUES {_FEED_ROWS}),
all_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM landing_files)),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header,
        [CASE WHEN field LIKE '"%'
              THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
              ELSE field END
         FOR field IN regexp_extract_all(',' || line, ',({_FIELD})', 1)] AS fields
    FROM all_lines WHERE trim(line, ' ') <> ''),
headers AS (
    SELECT file_id, fields AS header, [lower(trim(name, ' ')) FOR name IN fields] AS names
    FROM lines WHERE is_header),
records AS (
    SELECT file_id, feed, line_no, line, fields, names
    FROM lines JOIN headers USING (file_id) JOIN landing_files USING (file_id)
    WHERE NOT is_header),
latest_files AS (
    SELECT file_id, feed, file_name FROM landing_files
    QUALIFY row_number() OVER (
        PARTITION BY feed, file_name ORDER BY arrived_at DESC, file_id DESC) = 1)"""


def feed_records_sql(feed: Feed) -> str:
    """Build a query that projects a feed's records onto its columns. Requires ``FILE_CTES``."""
    select_exprs = (
        f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in feed.columns
    )
    return f"SELECT file_id, {', '.join(select_exprs)} FROM records WHERE feed = '{feed.name}'"


INGEST_RAW_FILES_SQL = f"""
WITH {FILE_CTES}
SELECT latest_files.file_id, latest_files.feed, file_name, count(line_no) AS records,
    coalesce(sum(len([c FOR c IN columns IF nullif(fields[list_position(names, c)], '') IS NULL]))
        FILTER (line_no IS NOT NULL), 0)::BIGINT AS null_fields
FROM latest_files JOIN feeds USING (feed) LEFT JOIN records USING (file_id)
GROUP BY ALL
"""

READ_SURVEY_FILES_SQL = f"WITH {FILE_CTES} {feed_records_sql(SURVEY)}"

INFER_FILE_SCHEMAS_SQL = rf"""
WITH {FILE_CTES},
columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_no,
        unnest(header) AS column_name
    FROM headers),
cells AS (
    SELECT columns.*, trim(nullif(fields[column_no], ''), ' ') AS cell,
        regexp_full_match(cell, '[+-]?\d+') AS is_whole,
        TRY_CAST(cell[1:10] AS DATE) >= DATE '0001-01-01' IS TRUE AS has_date
    FROM columns LEFT JOIN records USING (file_id))
SELECT file_id, column_no, column_name, count(cell) AS filled, CASE count(cell)
    WHEN 0 THEN 'string'
    WHEN count(TRY_CAST(cell AS INTEGER)) FILTER (is_whole) THEN 'int'
    WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (is_whole) THEN 'bigint'
    WHEN count_if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'))
        THEN 'double'
    WHEN count_if(has_date AND regexp_full_match(cell, '\d{{4}}-\d\d-\d\d')) THEN 'date'
    WHEN count_if(has_date AND regexp_full_match(
        cell, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')) THEN 'timestamp'
    ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_id, column_no, column_name
"""

FILE_HEADER_CHECK_SQL = f"""
WITH {FILE_CTES},
compared AS (
    SELECT file_id, feed, columns,
        list_filter(names, lambda name, i: name <> '' AND list_position(names, name) = i) AS found
    FROM landing_files JOIN feeds USING (feed) LEFT JOIN headers USING (file_id))
SELECT file_id, feed,
    coalesce(array_to_string(
        list_sort([c FOR c IN columns IF list_position(found, c) IS NULL]), ','), '')
        AS missing_columns,
    coalesce(array_to_string(
        list_sort([c FOR c IN found IF NOT list_contains(columns, c)]), ','), '') AS extra_columns,
    CASE WHEN found IS NULL THEN 'empty' WHEN missing_columns <> '' THEN 'missing'
         WHEN extra_columns <> '' THEN 'extra' WHEN found <> columns THEN 'reordered'
         ELSE 'ok' END AS verdict
FROM compared
"""

FILE_RECORD_QUARANTINE_SQL = f"""
WITH {FILE_CTES}
SELECT file_id, line_no::INTEGER AS line_no,
    CASE WHEN regexp_full_match(line, '(?:{_CLOSED_FIELD},)*"(?:[^"]|"")*') THEN 'open_quote'
         WHEN len(fields) < len(names) THEN 'too_few_fields'
         WHEN len(fields) > len(names) THEN 'too_many_fields' END AS problem,
    len(names)::INTEGER AS expected_fields, len(fields)::INTEGER AS found_fields, line AS line_text
FROM records WHERE problem IS NOT NULL
"""

RESENT_FILE_CHANGES_SQL = f"""
WITH {FILE_CTES},
resends AS (
    SELECT file_id, feed, file_name,
        lag(file_id) OVER (PARTITION BY feed, file_name ORDER BY arrived_at, file_id) AS replaces
    FROM landing_files QUALIFY replaces IS NOT NULL),
copies AS (
    SELECT file_id AS source, fields, row_number() OVER (PARTITION BY file_id, fields) AS copy
    FROM (
        SELECT file_id, [[name, fields[list_position(names, name)]]
            FOR name IN list_sort(list_distinct(names))
            IF fields[list_position(names, name)] <> ''] AS fields
        FROM records)),
compared AS (
    SELECT *, (
        SELECT count(*) FROM copies AS later JOIN copies AS earlier USING (fields, copy)
        WHERE later.source = file_id AND earlier.source = replaces) AS kept_records
    FROM resends)
SELECT *, (SELECT count(*) FROM copies WHERE source = file_id) - kept_records AS added_records,
    (SELECT count(*) FROM copies WHERE source = replaces) - kept_records AS removed_records
FROM compared
"""
