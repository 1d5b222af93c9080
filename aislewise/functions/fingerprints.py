"""Hash wide rows to detect duplicates without shuffling their full contents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a null-safe SHA-256 hash of the given string columns, truncated to 16 bytes.

    The probability of any collision among a trillion distinct rows is below 1 in 10^14.
    """
    # Length prefixes distinguish nulls from empty strings, and embedded commas from delimiters.
    lengths = (
        F.coalesce(F.octet_length(name), F.lit(-1)).cast("string") for name in columns
    )
    return F.unhex(
        F.substring(F.sha2(F.concat_ws(",", *lengths, *columns), 256), 1, 32)
    )
