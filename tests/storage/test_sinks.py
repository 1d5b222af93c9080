from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock, call

import pytest
from pyspark.sql import functions as F

from aislewise.operators.frames import literal_frame
from aislewise.plans.cart.audit import audit_deliveries
from aislewise.sinks.datasets import (
    read_dataset,
    replace_dataset,
    replace_partitions,
    write_batch,
)
from aislewise.sinks.jdbc import IncompleteLoadError, JdbcStore
from aislewise.sinks.lake import Lake, temporary_lakes
from aislewise.sinks.serving import CatalogStore
from aislewise.sinks.topics import format_for_sink
from aislewise.sinks.versioned import RETENTION_SETTING
from tests.support.settings import session_settings
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture(params=["catalog", "jdbc"])
def store(request, lake, database):
    return lake.serving if request.param == "catalog" else database


def test_missing_dataset_reads_as_empty(spark, tmp_path):
    assert collect_rows(read_dataset(spark, str(tmp_path / "absent"), "id int")) == []


def test_replace_dataset_drops_stale_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    df = spark.range(4).withColumn("part", F.col("id") % 2)

    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        replace_dataset(df, str(tmp_path), "part")
        assert collect_rows(
            replace_dataset(df.filter("id = 0"), str(tmp_path), "part")
        ) == [(0, 0)]


def test_write_batch_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        write_batch(spark.range(2), str(tmp_path), batch_id)

    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [(0, 0), (1, 0), (0, 1), (1, 1)]
    )


def test_replace_partitions_overwrites_or_clears_only_affected_partitions(
    spark, tmp_path
):
    path = str(tmp_path)
    stored_df = replace_dataset(
        spark.range(6).withColumn("part", F.col("id") % 3), path, "part"
    )
    unaffected_files = set(Path(path, "part=2").iterdir())

    replace_partitions(stored_df.filter("id = 0"), path, "part", losing_rows=[0, 1])

    assert_same_rows(spark.read.parquet(path), [(0, 0), (2, 2), (5, 2)])
    assert set(Path(path, "part=2").iterdir()) == unaffected_files


def test_replace_overwrites_serving_table_data_and_schema(spark, store):
    rows = [("é'\"😀", 1, 0.5), (None, None, None)]
    new_schema_df = literal_frame(spark, rows, "text string, n int, share double")

    for df in (spark.range(5), spark.range(0), new_schema_df):
        store.replace("report", df)
        assert_same_rows(store.read("report"), df)
    assert_same_rows(store.read("report", split_by="n"), new_schema_df)


def test_failed_load_preserves_existing_rows(spark, store):
    store.replace("report", spark.range(3))
    failing_col = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("disk full")
    )

    with pytest.raises(Exception, match="disk full"):
        store.replace(
            "report", spark.range(0, 100, 1, 1).select(failing_col.alias("id"))
        )

    assert_same_rows(store.read("report"), spark.range(3))
    store.replace("report", spark.range(4))
    assert store.read("report").count() == 4


def test_existing_rows_stay_readable_during_load(spark, store):
    store.replace("report", spark.range(3))

    for _ in range(2):
        store.replace(
            "report", store.read("report").select((F.col("id") + 10).alias("id"))
        )

    assert_same_rows(store.read("report"), spark.range(20, 23))


def test_refresh_is_atomic_for_concurrent_readers(spark, store):
    store.replace("report", spark.range(10))
    observed_counts = set()

    with ThreadPoolExecutor(1) as pool:
        refresh_future = pool.submit(store.replace, "report", spark.range(200_000))
        while not refresh_future.done():
            observed_counts.add(store.read("report").count())
        refresh_future.result()

    assert observed_counts | {store.read("report").count()} == {10, 200_000}


@pytest.mark.parametrize("bad_loads", [1, 3])
def test_load_with_duplicated_rows_is_never_served(
    spark, database, monkeypatch, bad_loads
):
    database.replace("report", spark.range(1))
    original_overwrite = JdbcStore.overwrite
    attempts = []

    def overwrite_with_task_retry(self, table, df):
        attempts.append(table)
        original_overwrite(
            self, table, df.union(df) if len(attempts) <= bad_loads else df
        )

    monkeypatch.setattr(JdbcStore, "overwrite", overwrite_with_task_retry)

    if bad_loads < database.load_attempts:
        database.replace("report", spark.range(5))
        assert database.read("report").count() == 5
    else:
        with pytest.raises(IncompleteLoadError):
            database.replace("report", spark.range(5))
        assert database.read("report").count() == 1


def test_session_settings_select_serving_store(spark, tmp_path, database):
    settings = {
        "spark.aislewise.jdbc.url": database.url,
        "spark.aislewise.jdbc.schema": "dbo",
    }

    with session_settings(spark, settings):
        lake = Lake.at(spark, str(tmp_path))
        lake.serving.replace("report", spark.range(2))
        lake.serving.replace("report", spark.range(3))

    assert database.read("dbo.report").count() == 3
    assert isinstance(Lake.at(spark, str(tmp_path)).serving, CatalogStore)


def test_catalog_store_handles_special_characters_in_path(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path / "Sam's `lake`"), database="odd_name")

    lake.serve("report", spark.range(2))

    assert collect_rows(
        lake.serve("report", lake.serving.read("report").filter("id > 0"))
    ) == [(1,)]


def test_reader_keeps_its_snapshot_across_refreshes(spark, lake):
    snapshot_df = lake.serve("report", spark.range(2))

    for start in (10, 20, 30):
        lake.serving.replace("report", spark.range(start, start + 1))

    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(lake.serving.read("report"), [(30,)])


def test_retention_removes_only_versions_from_current_run(spark, lake):
    prior_run_dir = Path(lake.root, "serving", "report", "000000001_full_earlier")
    prior_run_dir.mkdir(parents=True)

    with session_settings(spark, {RETENTION_SETTING: "0"}):
        for row_count in (1, 2, 3):
            served_df = lake.serve("report", spark.range(row_count))

    assert sorted(
        int(version.name[:9]) for version in prior_run_dir.parent.iterdir()
    ) == [1, 4]
    assert served_df.count() == 3


def test_published_rows_are_written_once(spark, lake):
    lake.publish("orders", spark.range(3).coalesce(1))

    assert len(list(Path(lake.root).rglob("*.parquet"))) == 1
    assert (
        lake.serving.read("orders").count()
        == lake.published(spark, "orders").count()
        == 3
    )


def test_temporary_lakes_removes_only_lakes_created_in_context(spark, lake):
    with temporary_lakes(spark):
        temp_lake = Lake.fresh(spark)
        for target_lake in (temp_lake, lake):
            target_lake.publish("report", spark.range(1))

    assert not Path(temp_lake.root).exists()
    assert not spark.catalog.databaseExists(temp_lake.serving.database)
    assert lake.serving.read("report").count() == 1


@pytest.fixture
def sql_server(spark, monkeypatch):
    """Return a SQL Server store and its mock connection, which reports that the table exists."""
    connection = Mock()
    connection.getMetaData().getTables().getString.return_value = "supply_chain"
    monkeypatch.setattr(JdbcStore, "_connect", lambda self: connection)
    monkeypatch.setattr(JdbcStore, "_load_checked", Mock())
    return JdbcStore(spark, "jdbc:sqlserver://db.example", schema="dbo"), connection


def test_sql_server_swaps_tables_in_one_transaction(spark, sql_server):
    store, connection = sql_server

    store.replace("supply_chain", spark.range(1))

    assert connection.mock_calls[-7:] == [
        call.setAutoCommit(False),
        call.createStatement(),
        call.createStatement().execute("DROP TABLE dbo.supply_chain"),
        call.createStatement().execute(
            "EXEC sp_rename 'dbo.supply_chain_staging', 'supply_chain'"
        ),
        call.createStatement().close(),
        call.commit(),
        call.close(),
    ]


def test_connection_error_is_not_treated_as_missing_table(spark, sql_server):
    store, connection = sql_server
    connection.getMetaData.side_effect = ConnectionError

    with pytest.raises(ConnectionError):
        store.replace("supply_chain", spark.range(1))

    connection.createStatement.assert_not_called()


def test_format_for_sink_emits_kafka_values_and_gapless_parquet_sequence(spark):
    messages_df = spark.range(6, numPartitions=2).withColumn("body", F.lit(b"{}"))

    assert format_for_sink(messages_df, "kafka").toArrow().to_pydict() == {
        "value": [b"{}"] * 6
    }
    audit_df = audit_deliveries(format_for_sink(messages_df, "parquet")).select(
        "messages", "missing_messages"
    )
    assert collect_rows(audit_df) == [(3, 0), (3, 0)]
