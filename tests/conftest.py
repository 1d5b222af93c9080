import os
import uuid

import pytest

from aislewise.session import build_session
from aislewise.sinks.jdbc import JdbcStore
from aislewise.sinks.lake import Lake
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.settings import (
    LARGE_DATA_SETTINGS,
    SETTINGS_FOR_TABLES,
    session_settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=SETTINGS_FOR_TABLES)
def data_dir(request, spark):
    with session_settings(spark, SETTINGS_FOR_TABLES[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def like_large_data(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def either_ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture
def lake(spark):
    return Lake.fresh(spark)


@pytest.fixture
def database(spark):
    """Create an empty in-memory Derby database embedded in the driver JVM."""
    return JdbcStore(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
