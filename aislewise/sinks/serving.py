"""SQL serving tables for dashboards.

Both the catalog and JDBC stores replace a table by staging the new data and swapping it in with a
single step. Readers see either the old or the new data, and a failed load leaves the old data intact.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.quoting import quote_identifier, quote_literal
from aislewise.sinks.versioned import VersionedFolder


class ServingStore(Protocol):
    """Interface for a database of serving tables."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, creating the table if needed."""

    def expose(self, table: str, path: str) -> None:
        """Replace the table's contents with an immutable Parquet dataset."""

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read the table. ``split_by`` names an integer column for partitioning large reads."""


@dataclass(frozen=True)
class CatalogStore:
    """A serving store backed by the Spark catalog, for Spark SQL clients.

    Each table is a view over one Parquet version. A refresh writes a new version and repoints the
    view, so in-flight queries finish on the old version regardless of how many refreshes follow.
    """

    spark: SparkSession
    database: str
    folder: str

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, creating the table if needed."""
        versions = VersionedFolder(self.spark, f"{self.folder}/{table}")
        version = versions.add(df)
        self.expose(table, version.path)
        versions.retire_all_but([version])

    def expose(self, table: str, path: str) -> None:
        """Point the table's view at an immutable Parquet dataset without copying it."""
        view, action = self._qualified(table), "ALTER"
        if not self.spark.catalog.tableExists(view):
            database = quote_identifier(self.database)
            location = quote_literal(self.folder)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
            action = "CREATE"
        self.spark.sql(
            f"{action} VIEW {view} AS SELECT * FROM parquet.{quote_identifier(path)}"
        )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read the table. ``split_by`` is ignored because Parquet is already splittable."""
        return self.spark.table(self._qualified(table))

    def _qualified(self, table: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"
