"""Running NumPy code on Arrow columns inside tasks, in slices of bounded size."""

import ctypes
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.arrays import run_bounds

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")

SLICE_BYTES = 1 << 20


class WorkerSingleton(Generic[Built]):
    """An object that each Python worker builds once from broadcast arguments and then reuses.

    The arguments are model files or weights, whose size does not depend on the corpus.
    """

    def __init__(self, build: Callable[..., Built], *arguments: object):
        self._build = build
        self._shared = SparkSession.active().sparkContext.broadcast(
            {"arguments": arguments}
        )

    def get(self) -> Built:
        """This worker's object."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def iter_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = 8
) -> Iterator[slice]:
    """Cut a column into runs of rows that start within ``max_bytes`` of each other.

    Every row counts ``row_bytes`` besides its content, which bounds the rows of a run as well.
    """
    sizes = np.full(len(column), row_bytes)
    if pa.types.is_list(column.type):
        sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
            np.int64
        )
    elif not pa.types.is_primitive(column.type):
        sizes += pc.binary_length(column).fill_null(0).to_numpy()
    if len(column):
        bounds = run_bounds((np.cumsum(sizes) - sizes) // max_bytes).tolist()
        yield from map(slice, bounds, bounds[1:])


def map_slices(
    work: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    **limits: int,
) -> Column:
    """Apply a function from rows to as many rows to each of a column's :func:`slices`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(batch, **limits):
                yield work(batch[rows])
        _release_unused_memory()

    # The mark keeps the optimizer from repeating the call for every use of its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """``mapInArrow``, for work that needs much memory for a short while."""

    def apply(batches: Batches) -> Batches:
        yield from work(batches)
        _release_unused_memory()

    return rows.mapInArrow(apply, schema)


def to_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the bounds of its rows among them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_buffers(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the bytes of ``data[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    buffers = [None, offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive runs of these sizes starts, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _release_unused_memory() -> None:
    """Workers outlive their tasks, and would each keep as much memory as they ever needed."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)
