"""Streaming access from tasks to binary files on shared storage, using Arrow filesystems."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from rankloom.sources.storage import FileSystem

BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class SharedFolder:
    """A directory identified by a fully qualified URI that resolves the same way on every node."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "SharedFolder":
        """Resolve ``path`` the same way Spark's readers and writers do."""
        filesystem, hadoop_path = FileSystem(spark).locate(path)
        return cls(filesystem.makeQualified(hadoop_path).toUri().toASCIIString())

    def sizes(self) -> dict[str, int]:
        """List file sizes in bytes recursively, keyed and sorted by relative path."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        files = (entry for entry in entries if entry.is_file)
        return dict(
            sorted((posixpath.relpath(file.path, root), file.size) for file in files)
        )

    def names(self) -> list[str]:
        """Return the sorted relative paths of all files under the directory."""
        return list(self.sizes())

    def make(self) -> None:
        """Create the directory if it does not exist."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(root)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        return filesystem.open_input_file(f"{root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a temporary file and rename it on success, so task failures and reruns are safe."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        with ExitStack() as on_failure:
            with filesystem.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
                on_failure.callback(filesystem.delete_file, temp_path)
                yield stream
            on_failure.pop_all()
        filesystem.move(temp_path, f"{root}/{name}")
