"""One step of stratified stochastic gradient descent, run as a single Spark stage.

The update is a recurrence that cannot be expressed as an aggregate, so it runs in NumPy. Spark
co-locates each task's inputs: the vectors of one user page and one item page, and the ratings of
their tile. The vectors are held in memory while the ratings are streamed in chunks.

All state is passed between steps as *messages* of packed records, each tagged with the step at
which it is ``due``. A shuffle therefore handles a few rows per task rather than one per vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankloom.functions.arrays import from_matrix, run_bounds, to_matrix
from rankloom.functions.workers import freeze_worker_gc
from rankloom.model import SIDES, other_side
from rankloom.operators.grids import Geometry
from rankloom.operators.relays import (
    HotId,
    Segment,
    constant_map,
    follow_maps,
    map_record,
)
from rankloom.operators.updates import UpdateRule, apply_chunk, vector_record

# A message holds user or item vectors, the affine maps of a relay, or task metrics.
MESSAGE_SCHEMA = "side string, page int, due bigint, content binary, marked binary"
MAPS, REPORTS = "maps", "reports"
VECTOR_SCHEMA = "id bigint, n bigint, visits bigint, loss double, factors array<double>"
# The totals are a task's loss and the squared change in its user factors and in its item factors.
REPORT_RECORD = np.dtype([("time", "<i8"), ("slot", "<i8"), ("totals", "<f8", (3,))])
BINARY_SCALARS = (pa.BinaryScalar, pa.LargeBinaryScalar)

# Packed rows are large, so Parquet has to check its buffer sizes after every row.
PACKED_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
# A step processes a few large rows, so whole-stage codegen has no benefit. Its shuffle files would
# fill the disks if they were left until the next garbage collection.
STEP_SESSION_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class StepContext:
    """Parameters shared by all tasks of one step.

    Attributes:
        number: The step's index within its epoch.
        time: The step's index within the whole run, which a message's ``due`` refers to.
        wait: Steps until the next non-empty step. Vectors without a route are sent there.
        rule: The update rule for the step's own ratings.
        relay_rule: The update rule for the relay started by the previous step, if any.
        closing: Whether the step is in the epoch's last stratum, whose factor deltas are reported.
    """

    number: int
    time: int
    wait: int
    rule: UpdateRule
    relay_rule: UpdateRule
    closing: bool
    geometry: Geometry
    rank: int
    hot_ids: tuple[HotId, ...]


def pack_vectors(vectors: DataFrame, geometry: Geometry, rank: int) -> DataFrame:
    """Pack rows of ``side``, ``page``, ``due``, ``id``, ``n`` and ``factors`` into messages."""

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        records = _to_vector_records(rows.sort_by("id"), rank)
        return pa.table(_build_packed_batch(*(part.as_py() for part in key), records))

    return (
        vectors.select("side", "page", "due", "id", "n", "factors")
        .repartitionById(geometry.slots, "page")
        .groupBy("side", "page", "due")
        .applyInArrow(pack, MESSAGE_SCHEMA)
    )


def pack_without_shuffle(vectors: DataFrame, rank: int, due: int) -> DataFrame:
    """Pack vectors due at the same step without a shuffle. A page may span several messages."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.sort_by([("side_no", "ascending"), ("page", "ascending")])
            sides = rows["side_no"].to_numpy()
            pages = rows["page"].to_numpy()
            records = _to_vector_records(rows, rank)
            for start, end in pairwise(run_bounds(sides, pages)):
                yield _build_packed_batch(
                    SIDES[sides[start]], pages[start], due, records[start:end]
                )

    columns = "int(side = 'item') AS side_no", "page", "id", "n", "factors"
    return vectors.selectExpr(*columns).mapInArrow(pack, MESSAGE_SCHEMA)


def unpack_vectors(messages: DataFrame, side: str, rank: int) -> DataFrame:
    """Return one row per vector of a side, with ``visits`` and ``loss`` accumulated over tiles."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            records = np.frombuffer(row["content"], vector_record(rank))
            columns = {name: records[name] for name in ("id", "n", "visits", "loss")}
            yield pa.record_batch(
                {**columns, "factors": from_matrix(records["factors"])}
            )

    return (
        messages.filter(f"side = '{side}'")
        .select("content")
        .mapInArrow(unpack, VECTOR_SCHEMA)
    )


def collect_task_metrics(messages: DataFrame) -> np.ndarray:
    """Collect one metrics record per task and step, sorted so that their sums are deterministic."""
    rows = messages.filter(f"side = '{REPORTS}'").select("content").collect()
    metrics = np.frombuffer(b"".join(row.content for row in rows), REPORT_RECORD)
    return metrics[np.lexsort((metrics["slot"], metrics["time"]))]


def run_step(
    messages: DataFrame, chunks: DataFrame, routes: DataFrame, step: StepContext
) -> DataFrame:
    """Run one training step on the messages that are due and return the new state as messages."""
    geometry = step.geometry
    step_routes = routes.filter(f"step = {step.number}").drop("step")
    messages = messages.unionByName(step_routes, allowMissingColumns=True)
    slot_expr = geometry.slot_of_page(step.number)
    step_filter = f"step = {step.number}"
    if 0 < step.number <= geometry.relays:
        slot_expr = f"explode(if(side = '{MAPS}', sequence(0, {geometry.slots - 1}), array({slot_expr})))"
        step_filter = f"step IN ({step.number - 1}, {step.number})"
    return (
        messages.selectExpr("*", f"{slot_expr} AS slot")
        .unionByName(chunks.filter(step_filter), allowMissingColumns=True)
        .repartitionById(geometry.slots, "slot")
        # Messages and routes have a null step, so they sort before the rating chunks.
        .sortWithinPartitions("step", "pos")
        .mapInArrow(lambda batches: _run_task(_rows(batches), step), MESSAGE_SCHEMA)
    )


def squared_factor_delta(records: np.ndarray, snapshot: np.ndarray | None) -> float:
    """Return the squared distance from the snapshot. Non-finite factors propagate by design."""
    factors = records["factors"]
    return np.square(factors - (factors if snapshot is None else snapshot)).sum()


def _run_task(rows: Iterator[dict], step: StepContext) -> Iterator[pa.RecordBatch]:
    messages, chunks = [], ()
    for row in rows:
        if row["step"] is not None:
            chunks = chain([row], rows)
            break
        messages.append(row)
    if messages or chunks:
        with np.errstate(all="ignore"):
            by_kind = {
                kind: [m for m in messages if m["side"] == kind]
                for kind in (*SIDES, MAPS)
            }
            pages = {side: VectorPage(by_kind[side], step) for side in SIDES}
            task = SlotTask(row["slot"], pages, by_kind[MAPS], step)
            for chunk in chunks:
                task.train(chunk)
            yield from task.send()
    freeze_worker_gc()


class VectorPage:
    """The vectors of one page held in a task's memory, sorted by id.

    In an epoch's last stratum, ``marked`` holds a snapshot of the factors from before that stratum.
    """

    def __init__(self, messages: list[dict], step: StepContext):
        vector_messages = [row for row in messages if row["content"] is not None]
        dtype = vector_record(step.rank)
        records = np.frombuffer(
            b"".join(row["content"] for row in vector_messages), dtype
        )
        order = np.argsort(records["id"], kind="stable")
        self.number = messages and messages[0]["page"]
        self.records = records.take(order)
        self.marked = None
        if any(row["marked"] for row in vector_messages):
            snapshots = (
                row["marked"]
                or np.frombuffer(row["content"], dtype)["factors"].tobytes()
                for row in vector_messages
            )
            self.marked = np.frombuffer(b"".join(snapshots)).reshape(-1, step.rank)[
                order
            ]
        routes = [row["waits"] for row in messages if row["content"] is None]
        self.waits = routes[0] if routes else np.full(len(order), step.wait)

    def factors_of(self, hot_id: HotId) -> np.ndarray:
        """Return a one-row matrix view of the id's vector, or an empty view if it is absent."""
        ids = self.records["id"]
        return self.records["factors"][
            ids.searchsorted(hot_id.id) : ids.searchsorted(hot_id.id, "right")
        ]

    def mark(self) -> None:
        if self.marked is None:
            self.marked = self.records["factors"].copy()

    def by_wait(self) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
        """Yield the records and their snapshots, grouped by the steps until they are next due."""
        order = np.argsort(self.waits, kind="stable")
        for start, end in pairwise(run_bounds(self.waits[order]) if len(order) else ()):
            rows = order[start:end]
            snapshot = None if self.marked is None else self.marked[rows]
            yield int(self.waits[rows[0]]), self.records.take(rows), snapshot


class SlotTask:
    """The work for one slot in one step.

    Completes the previous relay, then either starts the next relay or trains a tile.
    """

    def __init__(
        self,
        slot: int,
        pages: dict[str, VectorPage],
        map_messages: list[dict],
        step: StepContext,
    ):
        self._slot = slot
        self._pages = pages
        self._step = step
        self._totals = np.zeros(3)
        maps = np.frombuffer(
            b"".join(row["content"] for row in map_messages), map_record(step.rank)
        )
        self._arriving = follow_maps(maps[maps["slot"] < slot])
        self._own_maps: dict[int, np.ndarray] = {}
        for block, vector in follow_maps(maps).items():
            hot_id = step.hot_ids[block]
            self._pages[hot_id.side].factors_of(hot_id)[:] = vector[1:]

    def train(self, chunk: dict) -> None:
        step, block, (users, items) = self._step, chunk["block"], self._pages.values()
        if chunk["step"] >= step.geometry.relays:
            if step.closing:
                users.mark()
                items.mark()
            loss = apply_chunk(
                users.records, items.records, chunk["ratings"], step.rule
            )
            self._totals[0] += loss
        elif chunk["step"] < step.number:
            segment = self._segment(chunk, step.relay_rule)
            self._arriving[block], loss = segment.apply(self._arriving[block])
            self._totals[0] += loss
        else:
            composed_map = self._own_maps.get(block, np.eye(step.rank + 1))
            self._own_maps[block] = (
                composed_map @ self._segment(chunk, step.rule).compose()
            )

    def send(self) -> Iterator[pa.RecordBatch]:
        step = self._step
        for metric_idx, (side, page) in enumerate(self._pages.items(), 1):
            for wait, records, snapshot in page.by_wait():
                if step.number + wait >= step.geometry.epoch_steps:
                    self._totals[metric_idx] += squared_factor_delta(records, snapshot)
                    snapshot = None
                yield _build_packed_batch(
                    side, page.number, step.time + wait, records, snapshot
                )
        if step.number < step.geometry.relays:
            yield _build_packed_batch(MAPS, self._slot, step.time + 1, self.maps())
        yield _build_packed_batch(
            REPORTS, self._slot, step.time, np.array([self.report()], REPORT_RECORD)
        )

    def maps(self) -> np.ndarray:
        maps = [(block, self._slot, matrix) for block, matrix in self._own_maps.items()]
        for block, hot_id in enumerate(self._step.hot_ids):
            local_vectors = self._pages[hot_id.side].factors_of(hot_id)
            maps += [(block, -1, constant_map(vector)) for vector in local_vectors]
        return np.array(maps, map_record(self._step.rank))

    def report(self) -> tuple[int, int, np.ndarray]:
        return self._step.time, self._slot, self._totals

    def _segment(self, chunk: dict, rule: UpdateRule) -> Segment:
        hot_id = self._step.hot_ids[chunk["block"]]
        return Segment(
            hot_id, self._pages[other_side(hot_id.side)].records, chunk["ratings"], rule
        )


def _to_vector_records(rows: pa.Table | pa.RecordBatch, rank: int) -> np.ndarray:
    records = np.zeros(len(rows), vector_record(rank))
    records["id"], records["n"] = rows["id"].to_numpy(), rows["n"].to_numpy()
    records["factors"] = to_matrix(rows["factors"], rank)
    return records


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's packed rows, one message or chunk at a time, without copying bytes."""

    def unbox(value: pa.Scalar) -> object:
        if isinstance(value, pa.ListScalar) and value.is_valid:
            return value.values.to_numpy()
        return value.as_buffer() if type(value) in BINARY_SCALARS else value.as_py()

    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.column_names, map(unbox, values)))


def _build_packed_batch(
    side: str,
    page: int,
    due: int,
    content: np.ndarray,
    snapshot: np.ndarray | None = None,
) -> pa.RecordBatch:
    header = {
        "side": pa.array([side], pa.string()),
        "page": pa.array([page], pa.int32()),
        "due": pa.array([due], pa.int64()),
    }
    return pa.record_batch(
        header
        | {"content": _to_binary_array(content), "marked": _to_binary_array(snapshot)}
    )


def _to_binary_array(data: np.ndarray | None) -> pa.Array:
    """Wrap the data in a single-row binary array without copying it."""
    if data is None:
        return pa.nulls(1, pa.binary())
    content = pa.py_buffer(data)
    offsets = pa.py_buffer(np.array([0, content.size], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, content])
