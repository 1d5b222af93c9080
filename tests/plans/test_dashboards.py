from aislewise.plans.dashboards.refresh import (
    refresh_shopper_reports,
    read_serving_metrics,
)
from aislewise.plans.dashboards.sql import SHOPPER_REPORTS_REFRESH_SQL
from aislewise.sinks.lake import Lake
from aislewise.sources.survey import as_survey_export
from aislewise.sources.tables import load_table
from tests.support.tables import assert_same_rows, run_sql


def test_database_refresh_is_idempotent(spark, small_tables, tmp_path, database):
    lake = Lake(str(tmp_path), database)

    with as_survey_export(
        load_table(spark, small_tables, "survey_responses")
    ) as export:
        refresh_shopper_reports(spark, export, lake)
        refresh_shopper_reports(spark, export, lake)

    assert_same_rows(
        read_serving_metrics(database),
        run_sql(SHOPPER_REPORTS_REFRESH_SQL, small_tables),
    )
