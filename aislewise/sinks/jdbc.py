"""Serving tables in a relational database."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Rename statements by JDBC subprotocol, for databases that cannot rename with ALTER TABLE.
_RENAME_STATEMENTS = {
    "db2": "RENAME TABLE {old} TO {new}",
    "derby": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{new}'",
}
_STANDARD_RENAME = "ALTER TABLE {old} RENAME TO {new}"


class IncompleteLoadError(RuntimeError):
    """Raised when a loaded table's row count does not match the source row count."""


@dataclass(frozen=True)
class JdbcStore:
    """A serving store backed by a JDBC database.

    Attributes:
        url: The JDBC URL. Its driver must be on Spark's classpath.
        properties: Connection properties such as ``user`` and ``password``, and any Spark JDBC
            options, such as ``batchsize``.
        schema: The database schema for the tables. Defaults to the user's default schema.
        connections: Maximum number of concurrent connections for reads and writes.
        load_attempts: Maximum number of load attempts before failing on a row count mismatch.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 8
    load_attempts: int = 3

    def replace(self, table: str, df: DataFrame) -> None:
        """Load a staging table, validate its row count, and swap it in for the target table.

        The swap runs in one transaction, so it is atomic in databases with transactional DDL.
        """
        staging_table = f"{table}_staging"
        self._load_checked(staging_table, df)
        rename_sql = _RENAME_STATEMENTS.get(self.url.split(":")[1], _STANDARD_RENAME)
        table_exists = self._exists(table)
        with self._transaction() as statement:
            if table_exists:
                statement.execute(f"DROP TABLE {self._qualified(table)}")
            statement.execute(
                rename_sql.format(old=self._qualified(staging_table), new=table)
            )

    def expose(self, table: str, path: str) -> None:
        """Replace the table with a copy of a Parquet dataset."""
        self.replace(table, self.spark.read.parquet(path))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Recreate a table from ``df``. Readers may find it missing or partially written."""
        options = {"numPartitions": str(self.connections), **self.properties}
        df.write.jdbc(self.url, self._qualified(table), "overwrite", options)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read the table, in parallel if ``split_by`` names an integer partition column."""
        options = dict(self.properties)
        if split_by:
            options |= {
                "partitionColumn": split_by,
                "lowerBound": str(self._aggregate(table, f'MIN("{split_by}")')),
                "upperBound": str(self._aggregate(table, f'MAX("{split_by}")')),
                "numPartitions": str(self.connections),
            }
        return self.spark.read.jdbc(
            self.url, self._qualified(table), properties=options
        )

    def _load_checked(self, table: str, df: DataFrame) -> None:
        """Load the table, retrying on a row count mismatch.

        Each task commits independently, so a task retried after its commit inserts duplicates.
        """
        expected_count = df.count()
        for _ in range(self.load_attempts):
            self.overwrite(table, df)
            if self._aggregate(table, "COUNT(*)") == expected_count:
                return
        raise IncompleteLoadError(
            f"{table} does not hold the {expected_count} rows that were sent"
        )

    def _exists(self, table: str) -> bool:
        """Check JDBC metadata for the table, so an error is never mistaken for a missing table."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()

            def normalize_case(name: str) -> str:
                if metadata.storesUpperCaseIdentifiers():
                    return name.upper()
                return name.lower() if metadata.storesLowerCaseIdentifiers() else name

            catalog, schema = connection.getCatalog(), connection.getSchema()
            if self.schema and metadata.supportsSchemasInTableDefinitions():
                schema = normalize_case(self.schema)
            elif self.schema:
                catalog = self.schema
            # getTables treats the name as a LIKE pattern, so an underscore matches any character.
            with closing(
                metadata.getTables(catalog, schema, normalize_case(table), None)
            ) as result_set:
                while result_set.next():
                    if result_set.getString("TABLE_NAME").lower() == table.lower():
                        return True
        return False

    def _aggregate(self, table: str, expression: str) -> int:
        """Push an integer aggregate down to the database, returning 0 for an empty table."""
        query = f"(SELECT {expression} AS figure FROM {self._qualified(table)}) figures"
        result = self.spark.read.jdbc(self.url, query, properties=dict(self.properties))
        return int(result.first()[0] or 0)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        java_properties = java.util.Properties()
        java_properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, java_properties)

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table
