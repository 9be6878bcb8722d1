"""Hadoop file system helpers and scratch space on the cluster's shared storage."""

from __future__ import annotations

import itertools
import re
import uuid
from contextlib import AbstractContextManager, ExitStack
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession


class FileEntry(NamedTuple):
    """A file or folder, identified by its fully qualified path."""

    path: str
    is_folder: bool


class FileSystem:
    """Wrapper for Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[FileEntry]:
        """Return the entries matching a path or glob pattern, sorted by path."""
        fs, hadoop_path = self.locate(pattern)
        try:
            matches = fs.globStatus(hadoop_path) or []
        except IllegalArgumentException:
            # globStatus parses a colon in a name as a URI scheme separator; listStatus does not.
            glob_filter = self._hadoop.GlobFilter(hadoop_path.getName())
            parents = self.glob(hadoop_path.getParent().toString())
            folders = [self._path(path) for path, is_folder in parents if is_folder]
            matches = [
                match
                for folder in folders
                for match in fs.listStatus(folder, glob_filter)
            ]
        return sorted(
            FileEntry(match.getPath().toString(), match.isDirectory())
            for match in matches
        )

    def walk(self, path: str) -> list[str]:
        """Recursively list the files at or under a fully qualified path, including hidden files."""
        fs, hadoop_path = self.locate(path)
        if not fs.getFileStatus(hadoop_path).isDirectory():
            return [path]
        entries = fs.listStatus(hadoop_path)
        # Fetch all paths from the JVM in a single call, formatted as "{a,b}".
        to_string = self._jvm.org.apache.commons.lang3.ArrayUtils.toString
        joined = to_string(self._hadoop.FileUtil.stat2Paths(entries))
        paths = [f"{path}/{name}" for name in f",{joined[1:-1]}".split(f",{path}/")[1:]]
        if fs.getContentSummary(hadoop_path).getDirectoryCount() <= 1:
            return paths
        nested = (
            self.walk(p) if entry.isDirectory() else [p]
            for p, entry in zip(paths, entries)
        )
        return list(itertools.chain.from_iterable(nested))

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, so it resolves the same way on every node."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_atomically(self, path: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, hadoop_path = self.locate(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} was created by another writer")

    def locate(self, path: str) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path


class ManagedFolder:
    """A uniquely named folder. The library never deletes anything outside these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = FileSystem(self._spark).locate(self.path)
        fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, for readers that treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths already exists."""
    fs = FileSystem(spark)
    for path in paths:
        if fs.exists(path):
            raise FileExistsError(f"{path} exists and will not be replaced")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, from ``spark.checkpoint.dir`` or the SparkContext.

    Falls back to the warehouse directory, which must also be accessible to every executor.
    """
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage for persistent output."""
    return ManagedFolder(spark, get_shared_root(spark), f"rankloom-{purpose}").path


class Scratch:
    """A private folder on shared storage for intermediate tables that survive executor loss.

    Writing a table truncates its lineage and gives the optimizer accurate size statistics. When
    used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._folder = ManagedFolder(
            spark, parent or get_shared_root(spark), "rankloom-scratch"
        )
        self._numbers = itertools.count()
        self._held = ExitStack()

    def part(self) -> Scratch:
        """Create a nested scratch space that can be freed before its parent."""
        return Scratch(self._spark, self._folder.path)

    def new_path(self) -> str:
        """Return an unused path inside the scratch folder."""
        return f"{self._folder.path}/{next(self._numbers)}"

    def keep(self, rows: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
        """Materialize the rows as Parquet and read them back. ``options`` are writer options."""
        path = self.new_path()
        rows.write.options(**options or {}).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def hold(self, cache_context: AbstractContextManager[DataFrame]) -> DataFrame:
        """Enter a context manager that caches a DataFrame, and exit it when this space is freed."""
        return self._held.enter_context(cache_context)

    def free(self) -> None:
        """Release caches and delete the folder. DataFrames backed by either become unreadable."""
        self._held.close()
        self._folder.remove()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self.free()


def materialize(rows: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize the rows in ``scratch``, or by default in a new folder that is not cleaned up."""
    return (scratch or Scratch(rows.sparkSession)).keep(rows)
