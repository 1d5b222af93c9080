from pathlib import Path
from unittest.mock import Mock

import pytest

from aislewise.workspace import materialize, path_exists, scratch_folder, get_shared_dir


def make_session_without_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_shared_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    session = make_session_without_shared_dir("local[4]")

    get_shared_dir(session)

    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_materialize_checkpoints_to_shared_dir(spark):
    checkpoints_before = set(Path(get_shared_dir(spark)).glob("*/rdd-*"))

    materialized_df = materialize(spark.range(3))

    assert set(Path(get_shared_dir(spark)).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "test") as scratch_dir:
        assert scratch_dir.startswith(get_shared_dir(spark)) and path_exists(
            spark, scratch_dir
        )
        raise ZeroDivisionError

    assert not path_exists(spark, scratch_dir)
