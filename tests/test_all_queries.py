"""Checks that apply to every query, whether or not it has reference SQL."""

import re
from pathlib import Path

import pytest

from aislewise.catalog import discover_queries
from aislewise.sources.tables import TABLE_SCHEMAS, table_path
from tests.support.parallel import run_selected_in_parallel
from tests.support.tables import make_raw_table

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture(scope="module")
def runs_on_empty_tables(request, spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in TABLE_SCHEMAS:
        make_raw_table(spark, table, []).write.parquet(table_path(data_dir, table))
    return run_selected_in_parallel(
        request, lambda name: discover_queries()[name](spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", discover_queries())
def test_query_returns_documented_columns_on_empty_input(runs_on_empty_tables, name):
    [documented_columns] = re.findall(
        rf"^\| `{name}` \| .* \| (.*) \|$", QUERY_DOCS_PATH.read_text(), re.MULTILINE
    )

    assert runs_on_empty_tables[name].result().column_names == documented_columns.split(
        ", "
    )
