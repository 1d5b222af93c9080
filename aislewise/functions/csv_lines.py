"""Parse CSV text when headers differ between files.

Spark's CSV reader applies one schema to all files, by position. These expressions keep each line's
fields as an array instead, so that they can be matched with the header of their own file.

The dialect is comma-delimited with one record per line. A field that starts with a double quote
runs to its closing quote, or to the end of the line if unclosed. Quotes are escaped by doubling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'
_HEADER_PREAMBLE = rf"\A{BYTE_ORDER_MARK}?+(?: *+\r?\n)*+"


def split_lines(content: Column) -> Column:
    """Split file content into lines on LF or CRLF, stripping any leading byte order mark."""
    without_bom = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return F.split(without_bom.otherwise(content), r"\r?\n")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def header_line(content: Column) -> Column:
    """Return a file's first non-blank line, or null if there is none."""
    line = F.regexp_extract(
        content, rf"{_HEADER_PREAMBLE}((?:[^\r\n]++|\r(?!\n))*+)", 1
    )
    return F.when(~is_blank(line), line)


def header_line_number(content: Column) -> Column:
    """Return the 1-based line number of the header."""
    return (
        F.regexp_count(F.regexp_extract(content, _HEADER_PREAMBLE, 0), F.lit("\n")) + 1
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, preserving spaces."""
    # Each match includes the preceding comma, so that empty fields are matched too.
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    quote_aware_count = F.regexp_count(F.concat(F.lit(","), line), F.lit(f",{_FIELD}"))
    return F.when(line.contains('"'), quote_aware_count).otherwise(
        F.size(F.split(line, ","))
    )


def has_open_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    after_closing_quote = F.regexp_extract(field, pattern, 2)
    return F.when(
        field.startswith('"'), F.concat(unescaped, after_closing_quote)
    ).otherwise(field)
