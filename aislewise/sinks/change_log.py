"""A keyed merge-on-read table on plain Parquet, with write cost proportional to the change.

Each write appends a *delta* of upserts and tombstones. Readers merge the deltas with the latest
*snapshot*. When there are too many deltas, they are compacted into a single *digest*, or into a
new snapshot if they have reached half the size of the current one. Files are immutable, so a crash
cannot lose data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.frames import literal_frame
from aislewise.operators.joins import Lookup, fits_broadcast
from aislewise.operators.versions import last_per_key
from aislewise.sinks.versioned import Version, VersionedFolder
from aislewise.workspace import get_dir_size_bytes

_SNAPSHOT = "snapshot"
_DIGEST = "digest"
_DELTA = "delta"
_DELETED, _NUMBER = "_deleted", "_version"


@dataclass(frozen=True)
class ChangeLog:
    """A table with the given ``schema`` and one row per ``key``. Key columns must be non-null."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    max_deltas: int = 16

    def write(self, df: DataFrame, deletes: Column | None = None) -> None:
        """Upsert each row by key, or delete the key where ``deletes`` is true.

        Keys must be unique in ``df``. Writes are idempotent.
        """
        changes = df.withColumn(_DELETED, F.lit(False) if deletes is None else deletes)
        self._folder.add(changes, _DELTA)
        snapshot, deltas = self._live()
        if len(deltas) <= self.max_deltas:
            return
        if 2 * self._bytes(deltas) >= self._bytes(snapshot):
            self.compact()
        else:
            digest = self._folder.add(self._latest(self._scan(deltas)), _DIGEST)
            self._folder.retire_all_but([*snapshot, digest])

    def compact(self) -> None:
        """Write a new snapshot, sorted by key so that lookups benefit from data skipping."""
        snapshot_df = self.read().withColumn(_DELETED, F.lit(False)).orderBy(*self.key)
        self._folder.retire_all_but([self._folder.add(snapshot_df, _SNAPSHOT)])

    def read(self) -> DataFrame:
        """Return the current rows, without shuffling the snapshot if changed keys fit in memory."""
        snapshot, deltas = self._live()
        unchanged = self._scan(snapshot).drop(_NUMBER)
        changes = self._scan(deltas)
        if snapshot and deltas:
            changed_keys = Lookup.of(changes.select(*self.key).distinct())
            unchanged = changed_keys.join_to_unique(unchanged, self.key, "left_anti")
        return _drop_tombstones(self._latest(changes).unionByName(unchanged))

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the materialized ``keys``, scanning only their key range."""
        snapshot, deltas = self._live()
        df = self._scan(snapshot + deltas)
        if snapshot or deltas:
            leading_key = F.col(self.key[0])
            in_range = leading_key.between(
                *keys.select(F.min(leading_key), F.max(leading_key)).first()
            )
            key_lookup = Lookup(
                keys.select(*self.key), fits_broadcast(keys.select(*self.key))
            )
            df = key_lookup.join_to_unique(df.filter(in_range), self.key, "left_semi")
        return _drop_tombstones(self._latest(df))

    @property
    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def _live(self) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot, if any, and the deltas and digest to merge with it."""
        deltas: list[Version] = []
        for version in self._folder.newest_first():
            if version.kind == _SNAPSHOT:
                return [version], deltas
            if not deltas or deltas[-1].kind != _DIGEST:
                deltas.append(version)
        return [], deltas

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        file_schema = f"{self.schema}, {_DELETED} boolean"
        reader = self.spark.read.schema(file_schema)
        version_dfs = (
            reader.parquet(v.path).withColumn(_NUMBER, F.lit(v.number))
            for v in versions
        )
        empty_df = literal_frame(self.spark, [], f"{file_schema}, {_NUMBER} int")
        return reduce(DataFrame.unionByName, version_dfs, empty_df)

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, [_NUMBER]).drop(_NUMBER)

    def _bytes(self, versions: Sequence[Version]) -> int:
        return sum(get_dir_size_bytes(self.spark, version.path) for version in versions)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(_DELETED)).drop(_DELETED)
