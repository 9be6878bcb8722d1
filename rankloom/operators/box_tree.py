"""A bounding-box tree for pruning maximum inner product search.

The search uses one tree to route queries to shards, and one inside each task to prune most of a
shard. All methods are vectorized over batches of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_ID = np.iinfo(np.int64).max
# Relative floating-point error allowed for in bounds and matrix products.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Splits:
    """Median splits along principal axes. Node ``v`` has children ``2v`` and ``2v + 1``."""

    rotation: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    cut_id: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, vectors: np.ndarray, min_leaves: int) -> Splits:
        """Split at the median until there are at least ``min_leaves`` leaves. Break ties by id."""
        leaves = 1 << (min_leaves - 1).bit_length()
        scaled = vectors / (np.abs(vectors).max() or 1.0)
        scaled -= scaled.mean(axis=0)
        rotation = np.linalg.eigh(scaled.T @ scaled).eigenvectors
        splits = cls(
            rotation,
            np.zeros(leaves, int),
            np.zeros(leaves),
            np.zeros(leaves, np.int64),
        )
        rotated = splits.rotate(vectors)
        node_rows = {1: np.arange(len(ids))}
        scaled = scaled @ rotation
        for node in range(1, leaves):
            rows = node_rows.pop(node)
            if len(rows):
                axis = splits.axis[node] = (
                    scaled[rows[:: 1 + len(rows) // 256]].var(0).argmax()
                )
                rows = rows[np.lexsort((ids[rows], rotated[rows, axis]))]
                median_row = rows[len(rows) // 2]
                splits.cut[node], splits.cut_id[node] = (
                    rotated[median_row, axis],
                    ids[median_row],
                )
            node_rows[2 * node], node_rows[2 * node + 1] = np.split(
                rows, [len(rows) // 2]
            )
        return splits

    @property
    def leaves(self) -> int:
        """The number of leaves, a power of two."""
        return len(self.axis)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the principal axes, with identical rounding for equal vectors."""
        return np.einsum("ij,jk->ik", vectors, self.rotation)

    def place(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's leaf and its coordinates for bounding: rotated, then original."""
        rotated = self.rotate(vectors)
        node = np.ones(len(ids), int)
        for _ in range(self.leaves.bit_length() - 1):
            value = rotated[np.arange(len(ids)), self.axis[node]]
            pivot = self.cut[node]
            node = 2 * node + np.where(
                value == pivot, ids >= self.cut_id[node], value > pivot
            )
        return node - self.leaves, np.hstack([rotated, vectors])


@dataclass
class Queries:
    """A query batch. A match must score above ``floor``, or tie with an id below ``floor_id``."""

    vectors: np.ndarray
    rotated: np.ndarray
    slack: np.ndarray
    floor: np.ndarray
    floor_id: np.ndarray


class BoxTree:
    """The bounding box and minimum id of each node. ``unit`` means all vectors have length 1."""

    def __init__(
        self,
        splits: Splits,
        leaf: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        min_id: np.ndarray,
        unit: bool,
    ):
        """Build the tree from one bounding box per non-empty leaf."""
        self.splits, self.unit = splits, unit
        n_nodes = 2 * splits.leaves
        rank = len(splits.rotation)
        lows = np.full((n_nodes, 2 * rank), np.inf)
        highs = np.full((n_nodes, 2 * rank), -np.inf)
        self._first_id = np.full(n_nodes, MAX_ID)
        for level in range(splits.leaves.bit_length()):
            ancestor = (leaf + splits.leaves) >> level
            np.minimum.at(lows, ancestor, low)
            np.maximum.at(highs, ancestor, high)
            np.minimum.at(self._first_id, ancestor, min_id)
        self._filled = lows[:, -1] <= highs[:, -1]
        lows[~self._filled] = highs[~self._filled] = 0
        self._low, self._plain_low = np.hsplit(lows, 2)
        self._high, self._plain_high = np.hsplit(highs, 2)
        self._reach = np.maximum(-self._plain_low[1], self._plain_high[1]).sum()

    def prepare(
        self, vectors: np.ndarray, floor: np.ndarray, floor_id: np.ndarray
    ) -> Queries:
        """Build a query batch with the rotated vectors and rounding tolerances for this tree."""
        tol = ROUNDING_TOLERANCE * self._reach * np.abs(vectors).sum(axis=1)
        return Queries(
            vectors, self.splits.rotate(vectors), tol, floor.copy(), floor_id.copy()
        )

    def best_leaf(self, queries: Queries) -> np.ndarray:
        """Pick a leaf for each query by greedily following the highest upper bound."""
        node = np.ones(len(queries.floor), int)
        for _ in range(self.splits.leaves.bit_length() - 1):
            left, right = (
                np.where(
                    self._filled[child], self._ceiling(child, queries.rotated), -np.inf
                )
                for child in (2 * node, 2 * node + 1)
            )
            node = 2 * node + (right > left)
        return node - self.splits.leaves

    def open_leaves(
        self, queries: Queries, eps: float = 0.0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the queries it may match. ``floor`` may be raised while iterating.

        An ``eps`` between 0 and 1 makes the search approximate by also pruning marginal leaves.
        """
        stack = [(1, np.arange(len(queries.floor)))]
        while stack:
            node, rows = stack.pop()
            if self._filled[node] and len(
                rows := self._may_gain(node, queries, rows, eps)
            ):
                if node < self.splits.leaves:
                    stack += [(2 * node + 1, rows), (2 * node, rows)]
                else:
                    yield node - self.splits.leaves, rows

    def _ceiling(self, node: int | np.ndarray, rotated: np.ndarray, eps: float = 0.0):
        low, high = self._low[node], self._high[node]
        if self.unit:
            # For unit vectors, the dot product is 1 minus half the squared distance.
            gap = rotated - np.minimum(np.maximum(rotated, low), high)
            return 1 - np.vecdot(gap, gap) / (2 * (1 - eps) ** 2)
        center = (high + low) / 2
        half_width = (high - low) * ((1 - eps) / 2)
        return np.vecdot(rotated, center) + np.vecdot(np.abs(rotated), half_width)

    def _may_gain(
        self, node: int, queries: Queries, rows: np.ndarray, eps: float
    ) -> np.ndarray:
        margin = (
            self._ceiling(node, queries.rotated.take(rows, 0), eps)
            - queries.floor[rows]
        )
        tol = queries.slack[rows]
        may_improve = ~(margin < -tol)
        # The tolerance would prevent pruning when many scores are tied. In the original coordinates
        # the best corner gives a bound that needs no tolerance, so ties can be broken by id.
        near_ties = np.flatnonzero(may_improve & (margin <= tol))
        if len(near_ties):
            tied_rows = rows[near_ties]
            vectors = queries.vectors[tied_rows]
            floor = queries.floor[tied_rows]
            corner = np.where(
                vectors > 0, self._plain_high[node], self._plain_low[node]
            )
            upper_bound = ordered_dot(vectors, corner)
            wins_tie = self._first_id[node] < queries.floor_id[tied_rows]
            may_improve[near_ties] = (upper_bound > floor) | (
                (upper_bound == floor) & wins_tie
            )
        return rows.compress(may_improve)


def ordered_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summed left to right so equal vectors get equal scores."""
    return np.add.accumulate(left * right, axis=1)[:, -1] + 0.0
