"""Distributed connected components.

Edges point from a ``child`` to a smaller ``parent``. Each iteration contracts every component found
within a task to a star around its smallest node, then redirects each edge to its grandparent
(pointer jumping). These are the small-star and large-star steps of Kiveris et al. (2014), with a
stronger small-star step. Neither adds edges, and the number of iterations is logarithmic in the
length of the longest path.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.joins import skew_safe_left_join
from rankloom.llm.tasks import map_batches
from rankloom.sources.storage import Scratch

EDGE_SCHEMA = "child bigint, parent bigint"
WINDOW_LINKS = 200_000


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component.

    The input may contain duplicate edges, edges in either direction, and self-loops. Edges are
    partitioned by child only, so the children of a large star are never shuffled to one partition.
    """
    edges = edges.selectExpr(
        "greatest(child, parent) AS child", "least(child, parent) AS parent"
    )
    edges = edges.filter("child != parent")
    while True:
        by_child = edges.repartition("child").sortWithinPartitions("child")
        edges = scratch.keep(map_batches(by_child, _contract_batches, EDGE_SCHEMA))
        unconverged = scratch.keep(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        joined = skew_safe_left_join(edges, unconverged, "parent")
        edges = joined.select("child", F.coalesce("above", "parent").alias("parent"))


def contract_edges(edge_chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of ``(n, 2)`` edge arrays into stars with the same connectivity.

    The stream is processed in bounded windows. The edge of each window's last child carries over to
    the next window, so if the stream is sorted by child, each child's edges collapse into one.
    """
    window, size = [np.zeros((0, 2), np.int64)], 0
    for chunk in edge_chunks:
        window.append(chunk)
        size += len(chunk)
        if size >= WINDOW_LINKS:
            star_edges = _to_star_edges(np.concatenate(window))
            yield to_edge_batch(star_edges[:-1])
            window, size = [star_edges[-1:]], 0
    yield to_edge_batch(_to_star_edges(np.concatenate(window)))


def to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert an ``(n, 2)`` array to a record batch with ``child`` and ``parent`` columns."""
    return pa.record_batch({"child": edges[:, 0], "parent": edges[:, 1]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(np.column_stack(batch.columns) for batch in batches)


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(1), endpoints.min(1))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([nodes, nodes[root]])[root != np.arange(len(nodes))]


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children."""
    as_child = F.struct(F.col("child").alias("node"), F.col("parent").alias("above"))
    as_parent = F.struct(
        F.col("parent").alias("node"), F.lit(None).cast("bigint").alias("above")
    )
    return (
        edges.select(F.inline(F.array(as_child, as_parent)))
        .groupBy(F.col("node").alias("parent"))
        .agg(F.min("above").alias("above"), F.count("*").alias("n_rows"))
        .filter("above IS NOT NULL AND n_rows > 1")
    )
