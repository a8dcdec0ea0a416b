"""Sets of tables that readers see change all at once.

Every version of the set has a folder of its own, filled before anybody reads it.
An empty marker file, whose name holds the version's, makes it the current one. A
file system creates such a file in one step, so readers find the whole old set or
the whole new one, also after a crash at any point. Nothing is moved or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from cadence.operators.sinks import TableStore


class Releases:
    """Versions of a set of tables under ``root``; one writer releases at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _released(self) -> list[str]:
        """Names of all released versions, the oldest first."""
        markers = self._path(f"{self.root}/_releases")
        if not self._files.exists(markers):
            return []
        return sorted(status.getPath().getName() for status in self._files.listStatus(markers))

    def current(self) -> TableStore | None:
        """The tables of the current version, or None before the first release.

        A reader takes all its tables from one call, so they belong together.
        """
        released = self._released()
        return TableStore(self.spark, f"{self.root}/{released[-1]}") if released else None

    def prepare(self) -> TableStore:
        """An empty version, which no reader sees until it is released."""
        released = self._released()
        number = int(released[-1].split("-")[0]) + 1 if released else 1
        return TableStore(self.spark, f"{self.root}/{number:08d}-{uuid.uuid4().hex[:12]}")

    def release(self, version: TableStore) -> None:
        """Make a finished version the current one, in a single step."""
        name = version.root.rsplit("/", 1)[1]
        if not self._files.createNewFile(self._path(f"{self.root}/_releases/{name}")):
            raise FileExistsError(f"{name} is already released")

    def withdraw(self, version: TableStore) -> None:
        """Remove a version that this run prepared and did not release."""
        if version.root.rsplit("/", 1)[1] in self._released():
            raise ValueError(f"{version.root} is released")
        self._files.delete(self._path(version.root), True)

    def replaced(self) -> list[str]:
        """Folders of earlier versions, for the owner of the storage to delete once their readers are done."""
        return [f"{self.root}/{name}" for name in self._released()[:-1]]
