import shutil
from pathlib import Path

import pytest

from aislewise.sources.streams import Inbox
from aislewise.sources.tables import TABLE_SCHEMAS
from tests.support.tables import make_raw_table


class RestartingStreamJob:
    """Test harness that restarts a streaming job from its checkpoint for each input batch."""

    def __init__(self, spark, lake, folder, table_name, start_query):
        self._inbox = Inbox(spark, str(folder), TABLE_SCHEMAS[table_name])
        self._lake = lake
        self._table = table_name
        self._start = start_query
        self.last_run = None

    def receive(self, *records):
        """Write the records to the inbox, run the job and return its input row count."""
        self._inbox.deliver(
            make_raw_table(self._inbox.spark, self._table, records).coalesce(1)
        )
        return self.resume()

    def resume(self):
        self.last_run = self._start(self._inbox.stream(), self._lake)
        self.last_run.awaitTermination()
        return sum(progress.numInputRows for progress in self.last_run.recentProgress)

    def redo_last_batch(self, lost_partition=None):
        """Replay the last micro-batch, simulating a crash between its write and checkpoint commit.

        If given, ``lost_partition`` is deleted first to simulate an interrupted overwrite.
        """
        if lost_partition:
            shutil.rmtree(lost_partition)
        [commits_dir] = Path(self._lake.root, "checkpoints").glob("*/commits")
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)
        assert self.resume() > 0


@pytest.fixture
def stopping_job(spark, lake, tmp_path):
    return lambda table_name, start_query: RestartingStreamJob(
        spark, lake, tmp_path, table_name, start_query
    )
