"""Landing zone jobs that run on the ``landing_files`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans.landing.checks import check_headers, quarantine_malformed_records
from aislewise.plans.landing.column_types import infer_column_types
from aislewise.plans.landing.ingest import ingest_files
from aislewise.plans.landing.resends import compare_resent_files
from aislewise.sinks.lake import Lake
from aislewise.sources.feeds import SURVEY
from aislewise.sources.landing import parse_feed_records
from aislewise.sources.tables import load_table


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest delivery of each file into the processed zone and return load statistics."""
    return ingest_files(_load_landing_files(spark, data_dir), Lake.fresh(spark))


def read_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered survey files into one DataFrame, matching columns by name."""
    return parse_feed_records(_load_landing_files(spark, data_dir), SURVEY)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to show where dirty values would cause schema drift."""
    return infer_column_types(_load_landing_files(spark, data_dir))


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for missing, extra or reordered columns."""
    return check_headers(_load_landing_files(spark, data_dir))


def file_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that have an unclosed quote or the wrong number of fields."""
    return quarantine_malformed_records(
        _load_landing_files(spark, data_dir), Lake.fresh(spark)
    )


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count record changes in each resent file to distinguish duplicates from corrections."""
    return compare_resent_files(_load_landing_files(spark, data_dir))


def _load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "landing_files")
