"""Parse JSON objects strictly, with no partial results and a single parse per row."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aislewise.functions.messages import quote_decimals, quote_non_finite

_END_MARK, _MALFORMED = "__end", "__malformed"
# The value is random so that a producer cannot spoof the sentinel field in a message body.
_SENTINEL_VALUE = secrets.token_hex(8)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _MALFORMED,
}
_WHITE_SPACE = " \t\r\n"


def with_json_object(
    df: DataFrame, text: Column, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the given top-level keys, or null if ``text`` is not a single JSON object.

    Keys must match exactly, and duplicate keys use the last value. Numbers keep their original
    text, other values become compact JSON text, and invalid UTF-8 bytes become U+FFFD.
    """
    json, parsed = F.col("_json"), F.col("_parsed")
    # Trim conditionally because it is slow and rarely needed.
    trimmed = F.when(json.endswith("}"), json).otherwise(
        F.rtrim(json, F.lit(_WHITE_SPACE))
    )
    schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _END_MARK, _MALFORMED)]
    )
    is_valid = (parsed[_END_MARK] == _SENTINEL_VALUE) & parsed[_MALFORMED].isNull()
    is_empty_object = F.translate(json, _WHITE_SPACE, "") == "{}"
    fields = F.when(
        is_valid | is_empty_object, parsed.dropFields(_END_MARK, _MALFORMED)
    )
    return (
        df.withColumn("_json", quote_non_finite(text))
        .withColumn("_json", quote_decimals(json))
        .withColumn("_json", trimmed)
        .withColumn(
            "_parsed", F.from_json(_append_sentinel(json), schema, _STRICT_JSON)
        )
        # Use a generator to avoid reparsing: Spark inlines projections into pushed-down filters.
        .select(*df.columns, F.explode(F.array(fields)).alias(output_col))
    )


def _append_sentinel(json: Column) -> Column:
    """Insert a sentinel field before the trailing brace, or return null if there is none.

    ``from_json`` ignores anything after the first object, so it reads the sentinel only if that
    object spans the entire text. Splicing bytes is much cheaper than splicing characters.
    """
    sentinel_suffix = F.lit(f',"{_END_MARK}":"{_SENTINEL_VALUE}"}}'.encode())
    json_with_sentinel = F.overlay(
        json.cast("binary"), sentinel_suffix, F.octet_length(json)
    )
    return F.when(json.endswith("}"), json_with_sentinel.cast("string"))
