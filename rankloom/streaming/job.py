"""Base class for streaming jobs: an idempotent ``foreachBatch`` sink on plain Parquet.

Each micro-batch writes only its own changes, as one new part per table, and commits them atomically
with its batch ID, which is used to detect replays. Parts are merged on read, and the job compacts
parts of similar age as they accumulate, so a batch never rewrites a whole table.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankloom.session import run_concurrently, create_local_df
from rankloom.sources.storage import Scratch
from rankloom.sources.versions import VersionedFolder

PARTS_PER_MERGE = 8
NO_BATCH_ID = -1


@dataclass(frozen=True)
class StateTable:
    """A table maintained by a streaming job.

    ``combine`` merges rows from multiple parts, preserving the schema, and must be commutative
    and associative. Without it, the table is append-only. If ``replaced`` is set, each write
    overwrites the table.
    """

    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    replaced: bool = False


@dataclass(frozen=True)
class BatchChanges:
    """A batch's output rows, keyed by table name, and the counters to carry to the next batch."""

    rows: dict[str, DataFrame]
    counters: dict[str, int] = field(default_factory=dict)


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint share one folder, which is all a restart needs."""

    tables: dict[str, StateTable]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._versions = VersionedFolder(spark, folder)
        self._superseded: list[str] = []

    def initial_rows(self) -> dict[str, DataFrame]:
        """Return the rows that seed the tables before the first batch."""
        return {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations: filters and stateful operators."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, scratch: Scratch) -> BatchChanges:
        """Compute the changes for a prepared micro-batch. ``scratch`` is freed after the batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or restart the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        if self._versions.manifest is None and (rows := self.initial_rows()):
            self._commit(BatchChanges(rows), NO_BATCH_ID)
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def read(
        self, table: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a table as of the last committed batch. Defaults to the job's first table.

        If ``matching`` is given, rows are filtered to its keys before the parts are merged.
        """
        name = table or next(iter(self.tables))
        return self._combine(
            name,
            _get_table_parts(VersionedFolder(self.spark, self.folder), name),
            matching,
        )

    def snapshot(self) -> dict[str, DataFrame]:
        """Return a consistent snapshot of all tables as of the last committed batch."""
        versions = VersionedFolder(self.spark, self.folder)
        return {
            name: self._combine(name, _get_table_parts(versions, name))
            for name in self.tables
        }

    def counter(self, name: str) -> int:
        """Return a counter's last committed value, or 0 if it is unset."""
        return _get_manifest(self._versions)["counters"].get(name, 0)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process and commit a prepared micro-batch, unless it is already committed."""
        if batch_id <= _get_manifest(self._versions)["batch_id"]:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with Scratch(self.spark) as scratch:
            self._commit(self.process(batch, scratch), batch_id)

    def _commit(self, changes: BatchChanges, batch_id: int) -> None:
        manifest = _get_manifest(self._versions)
        jobs = (
            partial(self._add_part, name, rows) for name, rows in changes.rows.items()
        )
        parts = manifest["parts"] | dict(
            zip(changes.rows, run_concurrently(self.spark, *jobs))
        )
        counters = manifest["counters"] | changes.counters
        self._versions.commit(
            {"batch_id": batch_id, "parts": parts, "counters": counters}
        )

        # Retain superseded parts until the next compaction so that in-flight reads can finish.
        if superseded := _get_part_names(manifest["parts"]) - _get_part_names(parts):
            self._versions.discard(*self._superseded)
            self._superseded = list(superseded)

    def _combine(
        self, name: str, parts: list, matching: DataFrame | None = None
    ) -> DataFrame:
        table = self.tables[name]
        if not parts:
            return create_local_df(self.spark, [], table.schema)
        df = self._versions.read(table.schema, *(part for part, _ in parts))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return table.combine(df) if table.combine and len(parts) > 1 else df

    def _add_part(self, name: str, rows: DataFrame) -> list:
        """Write a part and return the table's parts as ``[part name, batch count]`` pairs."""
        parts = (
            [] if self.tables[name].replaced else _get_table_parts(self._versions, name)
        )
        # Size-tiered compaction: merge PARTS_PER_MERGE parts of equal batch count into one.
        sizes = [size for _, size in parts]
        while len(sizes) >= PARTS_PER_MERGE and sizes[-PARTS_PER_MERGE] == sizes[-1]:
            sizes[-PARTS_PER_MERGE:] = [PARTS_PER_MERGE * sizes[-1]]
        if len(sizes) < len(parts):
            merge_start = len(sizes) - 1
            compacted_part = self._versions.write(
                self._combine(name, parts[merge_start:]), name
            )
            parts = [*parts[:merge_start], [compacted_part, sizes[-1]]]
        return [*parts, [self._versions.write(rows, name), 1]]


def _get_manifest(versions: VersionedFolder) -> dict:
    return versions.manifest or {"batch_id": NO_BATCH_ID, "parts": {}, "counters": {}}


def _get_table_parts(versions: VersionedFolder, name: str) -> list:
    return _get_manifest(versions)["parts"].get(name, [])


def _get_part_names(parts_by_table: dict[str, list]) -> set[str]:
    return {part for parts in parts_by_table.values() for part, _ in parts}
