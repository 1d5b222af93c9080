"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from aislewise.session import is_local_master

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_master(sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aislewise-"))
    return sc.getCheckpointDir()


def generate_unique_name(purpose: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/aislewise/{generate_unique_name(purpose)}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory under the shared directory and delete it on exit."""
    scratch_dir = generate_unique_path(spark, purpose)
    fs, path = _get_hadoop_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        fs.delete(path, True)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists. Supports any file system Spark can read."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    return fs.exists(path)


def list_dir(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    entries = fs.listStatus(path) if fs.exists(path) else []
    return [entry.getPath().getName() for entry in entries]


def get_dir_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def remove_scratch_dir(spark: SparkSession, location: str) -> None:
    """Recursively delete a uniquely named scratch directory created by this run."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    fs.delete(path, True)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a path's fully qualified URI, which is independent of the working directory."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file on any file system Spark can write to. Fails if the file exists."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so later steps can reuse it without recomputing."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def _get_hadoop_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Get a location's Hadoop FileSystem and Path via Py4J, since PySpark has no API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
