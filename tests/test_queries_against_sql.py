"""Compare each query's result with its reference SQL, for queries expressible in SQL."""

import re
from importlib import import_module

import pytest

from aislewise.catalog import discover_queries
from tests.support.parallel import run_selected_in_parallel
from tests.support.plans import get_physical_plan
from tests.support.settings import SETTINGS_FOR_TABLES, session_settings
from tests.support.tables import assert_same_rows, run_sql

QUERIES = discover_queries()


def sql_of(name):
    sql_module = import_module(QUERIES[name].__module__.removesuffix("queries") + "sql")
    return getattr(sql_module, f"{name.upper()}_SQL", None)


@pytest.fixture(scope="module", params=SETTINGS_FOR_TABLES)
def runs(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def run_query_and_sql(name):
        result_df = QUERIES[name](spark, data_dir)
        return (
            result_df.toArrow(),
            get_physical_plan(result_df),
            run_sql(sql_of(name), data_dir),
        )

    with session_settings(spark, SETTINGS_FOR_TABLES[request.param]):
        return run_selected_in_parallel(request, run_query_and_sql)


@pytest.mark.parametrize("name", list(filter(sql_of, QUERIES)))
def test_query_matches_reference_sql(runs, name):
    actual, plan, expected = runs[name].result()

    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
