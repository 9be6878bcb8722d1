"""Task-local top-k search against a single shard of the targets."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rankloom.functions.arrays import run_bounds, to_matrix
from rankloom.operators.box_tree import BoxTree, Queries, Splits, ordered_dot

# Small leaves prune best, but each costs a few NumPy calls per batch of queries.
LEAF_VECTORS = 80
# Approximate number of vectors sampled per leaf to fit the splits.
LEAF_SAMPLE_SIZE = 64
# Limit the scores per matrix product so that they fit in the CPU cache.
MAX_SCORES_PER_MATMUL = 1 << 16
# An approximate search uses the first level that meets the target recall on a sample of queries.
APPROXIMATION_LEVELS = (0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.1)


@dataclass
class _SearchState:
    """State of a running search. ``best`` stores ``score - 1j * row`` to sort worst to best."""

    queries: Queries
    best: np.ndarray
    barred_leaf: np.ndarray
    barred_query: np.ndarray
    barred_row: np.ndarray


class ShardIndex:
    """Index over a shard of targets, sorted by id, grouped into :class:`BoxTree` leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, unit: bool):
        self._ids, self._vectors = ids, vectors
        n_leaves = math.ceil(len(ids) / LEAF_VECTORS)
        sample = slice(None, None, max(1, len(ids) // (n_leaves * LEAF_SAMPLE_SIZE)))
        splits = Splits.fit(ids[sample], vectors[sample], n_leaves)
        self._leaf_of, points = splits.place(ids, vectors)
        order = np.argsort(self._leaf_of, kind="stable")
        starts = run_bounds(self._leaf_of[order])[:-1]
        leaves = self._leaf_of[order[starts]]
        points = points[order]
        self._members = dict(zip(leaves.tolist(), np.split(order, starts[1:])))
        low = np.minimum.reduceat(points, starts)
        high = np.maximum.reduceat(points, starts)
        self._tree = BoxTree(splits, leaves, low, high, ids[order[starts]], unit)

    def top(self, query_batch: pa.RecordBatch, k: int, haste: float) -> pa.RecordBatch:
        """Return each query's top ``k`` non-excluded targets that beat its lower bound.

        ``haste`` is the approximation level, where 0 gives an exact search.
        """
        best = self._search(query_batch, k, haste)[:, ::-1]
        query_idx, position = np.nonzero(best.imag > -np.inf)
        matches = best[query_idx, position]
        return pa.record_batch(
            {
                "id": query_batch["id"].take(query_idx),
                "place": (position + 1).astype(np.int32),
                "other_id": self._ids[(-matches.imag).astype(int)],
                "score": matches.real,
            }
        )

    def haste_for(self, sample_batch: pa.RecordBatch, k: int, recall: float) -> float:
        """Return the highest approximation level that achieves ``recall`` on the sample queries."""
        exact_scores = self._search(sample_batch, k, 0.0).real
        threshold = np.maximum(exact_scores[:, 0], sample_batch["floor"].to_numpy())[
            :, None
        ]
        for level in APPROXIMATION_LEVELS:
            approx_scores = self._search(sample_batch, k, level).real
            if (approx_scores >= threshold).sum() >= recall * (
                exact_scores >= threshold
            ).sum():
                return level
        return 0.0

    def _search(self, query_batch: pa.RecordBatch, k: int, haste: float) -> np.ndarray:
        vectors = to_matrix(query_batch["factors"], self._vectors.shape[1])
        lower_bounds = (
            query_batch["floor"].to_numpy(),
            query_batch["floor_id"].to_numpy(),
        )
        initial_best = np.full((len(query_batch), k), complex(-np.inf, -np.inf))
        queries = self._tree.prepare(vectors, *lower_bounds)
        state = _SearchState(
            queries, initial_best, *self._barred(query_batch["excluded"])
        )

        # Scan the most promising leaf first, since its lower bound prunes most other leaves.
        best_leaf = self._tree.best_leaf(queries)
        order = np.argsort(best_leaf, kind="stable")
        for rows in np.split(order, run_bounds(best_leaf[order])[1:-1]):
            self._scan(state, best_leaf[rows[0]], rows)
        for leaf, rows in self._tree.open_leaves(queries, haste):
            self._scan(state, leaf, rows.compress(best_leaf[rows] != leaf))
        return state.best

    def _barred(self, excluded: pa.ListArray) -> tuple[np.ndarray, ...]:
        """Return the leaf, query and target row of each exclusion in this shard, sorted by leaf."""
        ids = excluded.flatten().to_numpy()
        query_idx = np.repeat(
            np.arange(len(excluded)), excluded.value_lengths().fill_null(0)
        )
        target_idx = np.searchsorted(self._ids, ids).clip(max=len(self._ids) - 1)
        in_shard = np.flatnonzero(self._ids[target_idx] == ids)
        in_shard = in_shard[np.argsort(self._leaf_of[target_idx[in_shard]])]
        return (
            self._leaf_of[target_idx[in_shard]],
            query_idx[in_shard],
            target_idx[in_shard],
        )

    def _scan(self, state: _SearchState, leaf: int, query_rows: np.ndarray) -> None:
        members = self._members[leaf]
        queries = state.queries
        targets = self._vectors.take(members, 0)
        exclusions = slice(*state.barred_leaf.searchsorted([leaf, leaf + 1]))
        excluded_query = state.barred_query[exclusions]
        excluded_row = state.barred_row[exclusions]
        chunk_size = math.ceil(MAX_SCORES_PER_MATMUL / len(members))
        for start in range(0, len(query_rows), chunk_size):
            rows = query_rows[start : start + chunk_size]
            scores = targets @ queries.vectors.take(rows, 0).T
            column = rows.searchsorted(excluded_query) % len(rows)
            in_chunk = rows[column] == excluded_query
            scores[members.searchsorted(excluded_row[in_chunk]), column[in_chunk]] = (
                -np.inf
            )
            active = np.flatnonzero(
                scores.max(axis=0) >= queries.floor[rows] - queries.slack[rows]
            )
            if len(active):
                self._admit(state, members, rows[active], scores.T[active])

    def _admit(
        self,
        state: _SearchState,
        members: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Rescore the matrix product's candidates exactly and update the top-k and lower bounds."""
        queries = state.queries
        best = state.best[rows]
        k = state.best.shape[1]
        cutoff = queries.floor[rows]
        if len(members) > k and np.isneginf(cutoff).any():
            cutoff = np.maximum(cutoff, np.partition(scores, -k)[:, -k])
        cutoff = np.maximum(cutoff - queries.slack[rows], np.finfo(float).min)
        query_idx, column = np.divmod(
            np.flatnonzero(scores >= cutoff[:, None]), len(members)
        )
        target_idx = members[column]
        position = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx)
        candidates = np.full(
            (len(rows), position.max(initial=0) + 1), complex(-np.inf, -np.inf)
        )
        exact_scores = ordered_dot(
            queries.vectors[rows[query_idx]], self._vectors[target_idx]
        )
        candidates[query_idx, position] = exact_scores - 1j * target_idx
        state.best[rows] = best = np.sort(np.hstack([candidates, best]))[:, -k:]
        improved = np.flatnonzero(
            (best[:, 0].real >= queries.floor[rows]) & np.isfinite(best[:, 0])
        )
        queries.floor[rows[improved]] = best[improved, 0].real
        queries.floor_id[rows[improved]] = self._ids[
            (-best[improved, 0].imag).astype(int)
        ]
