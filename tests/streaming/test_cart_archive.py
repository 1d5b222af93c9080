import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aislewise.streaming import cart_archive
from tests.support.records import message
from tests.support.tables import assert_same_rows, utc


def delivery(delivery_id, sequence_number, reason, day):
    metadata = {"delivery_id": delivery_id, "arrived_at": utc(2025, 1, 1)}
    return message(sequence_number, reason, hour=24 * (day - 7), **metadata)


def test_compaction_rewrites_only_changed_partitions_and_recovers_lost_partition(
    spark, lake, stopping_job, monkeypatch
):
    job = stopping_job("cart_deliveries", cart_archive.start_appending)
    archive_dir = Path(lake.curated(cart_archive.ARCHIVE))

    def delete_partition_and_fail(*_):
        shutil.rmtree(archive_dir / "event_date=2024-10-07")
        raise OSError

    job.receive(
        delivery(1, 1, "a", 7), delivery(2, 2, "b", 8), delivery(9, 3, "later copy", 9)
    )
    cart_archive.compact_archive(spark, lake)
    unaffected_files = set(archive_dir.glob("*-08/*"))

    job.receive(delivery(3, 4, "late", 7), delivery(4, 2, "b again", 8))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(cart_archive, "replace_partitions", delete_partition_and_fail)
        cart_archive.compact_archive(spark, lake)
    job.receive(delivery(5, 3, "first copy", 10))
    for _ in range(2):
        cart_archive.compact_archive(spark, lake)

    archive_df = cart_archive.read_archive(spark, lake)
    assert_same_rows(
        archive_df.select("sequence_number", F.day("event_date"), "abandonment_reason"),
        [(1, 7, "a"), (2, 8, "b"), (3, 10, "first copy"), (4, 7, "late")],
    )
    assert set(archive_dir.glob("*-08/*")) == unaffected_files
    assert len(list(archive_dir.glob("*-07/*.parquet"))) == 1
