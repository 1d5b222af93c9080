"""DuckDB equivalents of this package's parsing rules, for the SQL that validates query results."""


def int_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as an integer, truncating toward zero."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') "
        f"THEN TRY_CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS INTEGER) END"
    )


def number_sql(expr: str) -> str:
    """Return SQL that parses decimal or scientific notation as a double."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') "
        f"THEN TRY_CAST({expr} AS DOUBLE) END"
    )


def date_sql(expr: str) -> str:
    """Return SQL that parses a year-month-day string as a date."""
    return rf"""TRY_CAST(CASE
        WHEN regexp_matches({expr}, '^\s*0000') THEN NULL
        WHEN regexp_full_match({expr}, '\s*\d{{4}}\s*') THEN trim({expr}) || '-1-1'
        WHEN regexp_full_match({expr}, '\s*\d{{4}}-\d\d?\s*') THEN trim({expr}) || '-1'
        ELSE regexp_extract({expr}, '^\s*(\d{{4}}-\d\d?-\d\d?)([ T]|\s*$)', 1) END AS DATE)"""


def normalize_text_sql(expr: str) -> str:
    """Return SQL that normalizes text to lowercase NFC, trimming and collapsing whitespace."""
    return rf"trim(regexp_replace(lower(nfc_normalize({expr})), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ')"


def utc_sql(expr: str) -> str:
    """Return SQL that converts a timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def score_sql(answer: str) -> str:
    """Return SQL that maps a recommendation answer to its ordinal score."""
    return (
        f"CASE {answer} WHEN 'No' THEN 0 WHEN 'Sometimes' THEN 1 WHEN 'Yes' THEN 2 END"
    )
