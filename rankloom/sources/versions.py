"""A versioned folder of Parquet tables with atomic multi-table commits.

Tables are written under unique names and become visible only when a small versioned manifest
listing them is committed. Uncommitted files from a crashed writer are therefore ignored, and
nothing is ever overwritten.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from rankloom.sources.storage import FileSystem, ManagedFolder, escape_glob


class VersionedFolder:
    """A single writer's view of the folder. ``manifest`` is the latest commit, or ``None``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark)
        self._written: dict[str, ManagedFolder] = {}
        self.version = 0
        self.manifest: dict | None = None
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit. Versions are contiguous, so an exponential search finds it."""
        latest, stride = self.version, 1
        while stride:
            if self._files.exists(self._commit_path(latest + stride)):
                latest, stride = latest + stride, 2 * stride
            else:
                stride //= 2
        if latest > self.version:
            self.manifest = json.loads(self._files.read_text(self._commit_path(latest)))
            self.version = latest

    def write(
        self,
        df: DataFrame,
        prefix: str,
        options: dict[str, str] | None = None,
        partition_by: str | None = None,
    ) -> str:
        """Stage a table, invisible to readers until committed, and return its name for a manifest."""
        table = ManagedFolder(self.spark, self.folder, prefix)
        df.write.options(**(options or {})).parquet(
            table.path, partitionBy=partition_by
        )
        self._written[table.name] = table
        return table.name

    def read(
        self, schema: str, *names: str, session: SparkSession | None = None
    ) -> DataFrame:
        """Read one or more tables into a single DataFrame."""
        paths = (escape_glob(f"{self.folder}/{name}") for name in names)
        return (
            (session or self.spark)
            .read.schema(schema)
            .parquet(*paths, recursiveFileLookup=True)
        )

    def commit(self, manifest: dict) -> None:
        """Commit a manifest as the next version. Fails if a concurrent writer committed first."""
        text = json.dumps(manifest)
        self._files.create_atomically(self._commit_path(self.version + 1), text)
        self.version, self.manifest = self.version + 1, json.loads(text)

    def discard(self, *names: str) -> None:
        """Delete superseded tables, skipping any that this instance did not write."""
        for name in self._written.keys() & names:
            self._written.pop(name).remove()

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version:012d}.json"
