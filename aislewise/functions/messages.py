"""Encode and decode broker messages whose body is one flat JSON object."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Capture the next NaN or Infinity value outside a string literal, and the text preceding it.
_NON_FINITE = "NaN|-?Infinity"
_BARE_NON_FINITE = rf'\G((?:{_STRING}|(?!{_NON_FINITE})[^"])*+)({_NON_FINITE})(?!\s*:)'

# Likewise for the next top-level number that has a fraction or exponent, or is negative zero.
_MAX_NESTING_DEPTH = 16
_NESTED = reduce(
    lambda inner, _: rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]++|{inner})*+[\]}}]',
    range(_MAX_NESTING_DEPTH),
    "(?!)",
)
_DECIMAL = r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,}])"
_SKIPPED = rf'{_STRING}|{_NESTED}|[^":\[\]{{}}]++|:(?!\s*+{_DECIMAL})'
_TOP_LEVEL_DECIMAL = rf"\G((?:\A\s*+\{{)?+(?:{_SKIPPED})*+:\s*+)({_DECIMAL})"
_MAY_HAVE_DECIMAL = r":\s*+(?:-|\d++[.eE])"


def encode_body(fields: Mapping[str, Column]) -> Column:
    """Serialize fields as a UTF-8 JSON object, preserving key order and null values."""
    message = F.struct(*(value.alias(key) for key, value in fields.items()))
    return F.to_json(message, {"ignoreNullFields": "false"}).cast("binary")


def decode_body(body: Column) -> Column:
    """Decode a message body as a UTF-8 string."""
    return body.cast("string")


def quote_non_finite(text: Column) -> Column:
    """Quote bare ``NaN`` and ``Infinity`` values to produce valid JSON.

    pandas writes ``NaN`` for missing values. Spark can accept these tokens itself, but adds
    literal quotes when reading them as strings.
    """
    quoted = F.regexp_replace(text, _BARE_NON_FINITE, '$1"$2"')
    return F.when(text.contains("NaN") | text.contains("Infinity"), quoted).otherwise(
        text
    )


def quote_decimals(text: Column) -> Column:
    """Quote top-level decimals so Spark does not reformat them, e.g. ``4.50`` as ``4.5``."""
    quoted = F.regexp_replace(text, _TOP_LEVEL_DECIMAL, '$1"$2"')
    return F.when(text.rlike(_MAY_HAVE_DECIMAL), quoted).otherwise(text)
