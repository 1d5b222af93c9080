from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aislewise.operators.frames import literal_frame
from aislewise.sinks.change_log import ChangeLog
from aislewise.sinks.versioned import RETENTION_SETTING
from tests.support.settings import session_settings
from tests.support.tables import assert_same_rows

SCHEMA = "id bigint, value string"


@pytest.fixture
def log(spark, tmp_path):
    return ChangeLog(spark, str(tmp_path), SCHEMA, ["id"], max_deltas=2)


def write(log, *rows):
    log.write(literal_frame(log.spark, rows, SCHEMA), deletes=F.col("value").isNull())


def kinds(log):
    return [
        version_dir.name.split("_")[1]
        for version_dir in sorted(Path(log.path).iterdir())
    ]


def test_applies_upserts_and_deletes(spark, log):
    assert log.read().isEmpty()

    write(log, (1, "a"), (2, "b"), (3, "c"))
    write(log, (1, "A"), (2, None), (9, None))

    assert_same_rows(log.read(), [(1, "A"), (3, "c")])
    assert_same_rows(log.look_up(spark.range(3)), [(1, "A")])


def test_small_deltas_do_not_rewrite_large_snapshot(spark, log, like_large_data):
    log.write(
        spark.range(20_000).withColumn("value", F.sha1(F.col("id").cast("string")))
    )
    log.compact()
    [snapshot_dir] = Path(log.path).glob("*_snapshot_*")
    mtimes_before = {file: file.stat().st_mtime_ns for file in snapshot_dir.iterdir()}

    with session_settings(spark, {RETENTION_SETTING: "0"}):
        for row in [(0, None), (1, "x"), (1, "y"), (2, "z")]:
            write(log, row)

    assert kinds(log) == ["snapshot", "digest", "delta"]
    assert {
        file: file.stat().st_mtime_ns for file in snapshot_dir.iterdir()
    } == mtimes_before
    assert log.read().count() == 19_999
    assert_same_rows(log.look_up(spark.range(3)), [(1, "y"), (2, "z")])


def test_compacts_into_new_snapshot_when_deltas_exceed_snapshot_size(log):
    write(log, (1, "a"))
    pre_compaction_df = log.read()

    write(log, (2, "b"))
    write(log, (1, None))

    assert kinds(log)[-1] == "snapshot"
    assert_same_rows(log.read(), [(2, "b")])
    assert_same_rows(pre_compaction_df, [(1, "a")])


def test_read_ignores_uncommitted_write(log):
    write(log, (1, "a"))
    write(log, (1, "lost"))

    (max(Path(log.path).iterdir()) / "_SUCCESS").unlink()

    assert_same_rows(log.read(), [(1, "a")])
