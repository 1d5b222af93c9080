"""Clean a text feed using declarative rules, in a single pass with no shuffle."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.nulls import any_null


@dataclass(frozen=True)
class CleaningRules:
    """Validation and conversion rules for a feed.

    Attributes:
        required: Columns that must be non-null in the raw row. Blank strings count as non-null.
        converters: Per-column cast or normalization. Other columns pass through unchanged.
        defaults: Per-column fill values for nulls that remain after conversion.
    """

    required: tuple[str, ...]
    converters: Mapping[str, Callable[[Column], Column]]
    defaults: Mapping[str, int | float]

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return valid rows with converters and defaults applied. Keeps duplicates and outliers."""
        converted = {
            name: convert(F.col(name)) for name, convert in self.converters.items()
        }
        return (
            raw_df.filter(~self.lacks_required())
            .withColumns(converted)
            .fillna(dict(self.defaults))
        )

    def rejects(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that ``clean`` drops, with the names of their ``missing_columns``."""
        missing = (F.when(F.col(name).isNull(), name) for name in self.required)
        return raw_df.filter(self.lacks_required()).withColumn(
            "missing_columns", F.concat_ws(",", *missing)
        )

    def lacks_required(self) -> Column:
        """Return a predicate that is true when any required column of a raw row is null."""
        return any_null(self.required)
