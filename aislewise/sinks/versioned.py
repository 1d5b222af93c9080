"""A directory of numbered, immutable Parquet versions.

A version is committed once Spark writes its ``_SUCCESS`` marker, so readers never see a partial
write, even after a crash. Superseded versions are retained for ``spark.aislewise.retentionSeconds``
(one hour by default) so that in-flight queries can finish, and are then deleted by the run that
wrote them. A run never deletes versions written by other runs.
"""

import re
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aislewise.workspace import (
    get_qualified_uri,
    list_dir,
    path_exists,
    remove_scratch_dir,
    generate_unique_name,
)

RETENTION_SETTING = "spark.aislewise.retentionSeconds"

_VERSION_NAME = re.compile(r"(\d{9})_([a-z]+)_\w+")

# Maps each version path written by this run to the time it was superseded, or None until then.
_superseded_at: dict[str, float | None] = {}


@dataclass(frozen=True, order=True)
class Version:
    """One version of a Parquet dataset. ``kind`` is a label assigned by the writer."""

    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """Manages the versions under one path. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first, checking each ``_SUCCESS`` marker lazily."""
        for version in sorted(self._attempts(), reverse=True):
            if path_exists(self.spark, f"{version.path}/_SUCCESS"):
                yield version

    def latest(self) -> Version:
        """Return the latest committed version."""
        for version in self.newest_first():
            return version
        raise FileNotFoundError(f"Nothing has been written to {self.path}")

    def add(self, df: DataFrame, kind: str = "full") -> Version:
        """Write ``df`` as the next version."""
        next_number = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        path = f"{get_qualified_uri(self.spark, self.path)}/{next_number:09d}_{generate_unique_name(kind)}"
        df.write.parquet(path)
        _superseded_at[path] = None
        return Version(next_number, kind, path)

    def retire_all_but(self, active_versions: Iterable[Version]) -> None:
        """Mark this run's inactive versions as superseded, and delete those past retention."""
        now = time.monotonic()
        retention = float(self.spark.conf.get(RETENTION_SETTING, "3600"))
        for version in set(self._attempts()) - set(active_versions):
            if version.path in _superseded_at:
                superseded_time = _superseded_at[version.path] = (
                    _superseded_at[version.path] or now
                )
                if now - superseded_time >= retention:
                    remove_scratch_dir(self.spark, version.path)
                    del _superseded_at[version.path]

    def _attempts(self) -> list[Version]:
        base_uri = get_qualified_uri(self.spark, self.path)
        matches = filter(
            None, map(_VERSION_NAME.fullmatch, list_dir(self.spark, base_uri))
        )
        return [
            Version(int(match[1]), match[2], f"{base_uri}/{match[0]}")
            for match in matches
        ]
