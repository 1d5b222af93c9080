"""Normalize text labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_label(text: Column) -> Column:
    """Trim leading and trailing spaces, preserving tabs and non-breaking spaces."""
    return F.trim(text)


def normalize_code(text: Column) -> Column:
    """Trim and uppercase a label from a fixed vocabulary, such as a region or a status."""
    return F.upper(F.trim(text))


def fold_label(text: Column) -> Column:
    """Trim and lowercase a label for comparisons that ignore case and padding."""
    return F.lower(F.trim(text))


def spelling_key(text: Column) -> Column:
    """Build a normalized matching key: lowercase NFC, with whitespace trimmed and collapsed."""
    # Spark has no normalization function, but ships ICU; calling it keeps the work in the JVM.
    nfc_text = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    key = F.trim(F.regexp_replace(F.lower(nfc_text), r"\p{IsWhite_Space}+", " "))
    return F.when(text.isNotNull(), key)
