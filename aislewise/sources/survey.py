"""Read the shopper survey from its CSV export."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.csv_files import CsvSource, as_csv_feed, select_by_header
from aislewise.sources.feeds import RATINGS, SURVEY

# The survey tool exports title-case headers, and the last one has a trailing space.
EXPORT_HEADERS = {name: name.title() for name in SURVEY.columns} | {
    "rating_accuracy": "Rating_Accuracy "
}


def read_survey(
    spark: SparkSession, source: CsvSource, infer_types: bool = False
) -> DataFrame:
    """Read ``response_id`` and the nine answer columns, generating IDs if the export has none.

    Ratings stay strings even with schema inference, so numbers are always parsed by the same rule.
    """
    raw_df = source.read(spark, infer_types, as_text=RATINGS)
    survey = select_by_header(raw_df, SURVEY.columns, ["response_id"])
    if "response_id" not in survey.columns:
        return survey.select(F.monotonically_increasing_id().alias("response_id"), "*")
    return survey.withColumn("response_id", F.col("response_id").cast("bigint"))


@contextmanager
def as_survey_export(responses: DataFrame) -> Iterator[CsvSource]:
    """Yield stored responses as a temporary CSV source in the survey tool's export format."""
    answers = responses.select("response_id", *SURVEY.columns)
    with as_csv_feed(answers.withColumnsRenamed(EXPORT_HEADERS)) as source:
        yield source
