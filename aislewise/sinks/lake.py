"""Data lake zones and the serving store for published results."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.quoting import quote_identifier
from aislewise.sinks.jdbc import JdbcStore
from aislewise.sinks.serving import CatalogStore, ServingStore
from aislewise.sinks.versioned import VersionedFolder
from aislewise.workspace import (
    get_qualified_uri,
    generate_unique_path,
    remove_scratch_dir,
)

JDBC_SETTINGS = "spark.aislewise.jdbc."

# Root paths from ``Lake.fresh`` that the innermost ``temporary_lakes`` block will clean up.
_temporary_roots: ContextVar[list[str]] = ContextVar("temporary_roots")


@dataclass(frozen=True)
class Lake:
    """The storage zones and serving store that a job writes to.

    Each dataset has its own directory within a zone, so overwriting one never affects another.
    """

    root: str
    serving: ServingStore

    @classmethod
    def at(cls, spark: SparkSession, root: str, database: str = "aislewise") -> "Lake":
        """Open the lake at ``root``, choosing the serving store from the session configuration.

        If ``spark.aislewise.jdbc.url`` is set, tables are written to that database in the schema
        ``spark.aislewise.jdbc.schema``, and all other settings with that prefix become connection
        properties. Otherwise, tables are registered under ``database`` in the Spark catalog.
        """
        if not spark.conf.get(f"{JDBC_SETTINGS}url", None):
            return cls(
                root,
                CatalogStore(
                    spark, database, get_qualified_uri(spark, f"{root}/serving")
                ),
            )
        properties = {
            key.removeprefix(JDBC_SETTINGS): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_SETTINGS)
        }
        url = properties.pop("url")
        schema = properties.pop("schema", None)
        return cls(root, JdbcStore(spark, url, properties, schema))

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared directory, for a run with no prior state."""
        root = generate_unique_path(spark, "lake")
        _temporary_roots.get([]).append(root)
        return cls.at(spark, root, _database_name(root))

    def processed(self, dataset: str) -> str:
        """Return the path for raw data converted to a columnar format with values unchanged."""
        return f"{self.root}/processed/{dataset}"

    def curated(self, dataset: str) -> str:
        """Return the path for typed, cleaned and derived data."""
        return f"{self.root}/curated/{dataset}"

    def quarantine(self, dataset: str) -> str:
        """Return the path for rejected input awaiting repair."""
        return f"{self.root}/quarantine/{dataset}"

    def model(self, name: str) -> str:
        """Return the path for a fitted model."""
        return f"{self.root}/models/{name}"

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.root}/checkpoints/{job}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a curated dataset and expose it as the serving table ``name``."""
        versions = VersionedFolder(df.sparkSession, self.curated(name))
        version = versions.add(df)
        self.serving.expose(name, version.path)
        versions.retire_all_but([version])
        return df.sparkSession.read.schema(df.schema).parquet(version.path)

    def published(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the latest version of a curated dataset written by ``publish``."""
        path = VersionedFolder(spark, self.curated(name)).latest().path
        if isinstance(self.serving, CatalogStore):
            # Spark reuses work across a dataset and its view only if their file references match.
            return spark.table(f"parquet.{quote_identifier(path)}")
        return spark.read.parquet(path)

    def serve(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a serving table and read it back from the serving store."""
        self.serving.replace(table, df)
        return self.serving.read(table)


@contextmanager
def temporary_lakes(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the lakes created by ``Lake.fresh`` in the block and their catalog databases.

    Query results are read lazily from these lakes, so they must be consumed inside the block.
    """
    roots: list[str] = []
    token = _temporary_roots.set(roots)
    try:
        yield
    finally:
        _temporary_roots.reset(token)
        for root in roots:
            spark.sql(
                f"DROP DATABASE IF EXISTS {quote_identifier(_database_name(root))} CASCADE"
            )
            remove_scratch_dir(spark, root)


def _database_name(lake_root: str) -> str:
    return lake_root.rpartition("/")[2]
