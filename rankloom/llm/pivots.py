"""All-pairs Hamming distance search over 64-bit fingerprints, using pivot distance tables.

A fingerprint's row of the table holds its Hamming distances to 64 reference fingerprints, the
pivots. By the triangle inequality, the largest difference between two rows is a lower bound on the
distance between their fingerprints. Pairs whose bound exceeds the threshold are pruned, and only
the remaining candidates are verified exactly.

To avoid enumerating all pairs before pruning, the table also yields a shuffle key. Pivots come
in 16 families: a random anchor, and three more that differ from it within the family's own four
bits. A row's *offsets* in a family, its distances to those three minus that to the anchor, depend
on these four bits alone. Fingerprints ``r`` bits apart thus have equal offsets in all but ``r``
families. A *cell* is a bucket of rows with equal offsets outside some set of *free* (wildcard)
families, and the sets are chosen so that every close pair shares a cell. An oversized cell is split
into cells with fewer free families, which loses no pair and ends at cells of at most ``16 ** r``
rows.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.components import EDGE_SCHEMA, contract_edges, to_edge_batch
from rankloom.llm.tasks import map_batches
from rankloom.sources.storage import Scratch

FAMILIES = 16
FAMILY_BITS = 4
ALL_FAMILIES_MASK = (1 << FAMILIES) - 1
# XOR masks from a family's anchor to its pivots. The three offsets distinguish all 16 bit patterns.
FAMILY_FLIPS = (0b0000, 0b1011, 0b1101, 0b1110)
MAX_DISTANCE = 4
MAX_CELL_ROWS = 1024


@dataclass(frozen=True)
class PivotSearch:
    """Finds fingerprints within ``max_distance`` bits. The other fields do not affect results."""

    max_distance: int = 2
    max_cell_rows: int = MAX_CELL_ROWS
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    def pivots(self) -> np.ndarray:
        """Return the pivot fingerprints, one row per family with the anchor first."""
        anchors = np.random.default_rng(self.seed).integers(
            2**64, size=(FAMILIES, 1), dtype="u8"
        )
        shifts = FAMILY_BITS * np.arange(FAMILIES, dtype="u8")[:, None]
        return anchors ^ (np.array(FAMILY_FLIPS, "u8") << shifts)

    def distance_table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from each fingerprint to each pivot."""
        return np.bitwise_count(
            fingerprints.view("u8")[:, None] ^ self.pivots().ravel()
        ).view("i1")

    def close_pairs(self, fingerprints: DataFrame, scratch: Scratch) -> DataFrame:
        """Return all close pairs of distinct ``fingerprint`` values, with the larger as child."""

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                to_edge_batch(np.sort(pairs)[:, ::-1]) for pairs in self._sweep(batches)
            )

        return map_batches(
            self.cells(fingerprints, scratch), find_edges, EDGE_SCHEMA
        ).distinct()

    def spanning_links(self, fingerprints: DataFrame, scratch: Scratch) -> DataFrame:
        """Return edges with the connectivity of :meth:`close_pairs`, far fewer in dense groups."""
        cells = self.cells(fingerprints, scratch)
        return map_batches(
            cells, lambda batches: contract_edges(self._sweep(batches)), EDGE_SCHEMA
        )

    def cells(self, fingerprints: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``(cell, fingerprint)`` rows clustered by cell, with oversized cells split."""
        rows = fingerprints.select(
            F.lit(ALL_FAMILIES_MASK).alias("free"), "fingerprint"
        )
        rows = self._subdivide(rows, [ALL_FAMILIES_MASK])
        finalized = []
        while True:
            sizes = rows.groupBy("free", "cell").count()
            is_oversized = f"count > {self.max_cell_rows} AND bit_count(free) > {self.max_distance}"
            oversized = scratch.keep(sizes.filter(is_oversized))
            free_masks = [
                row.free for row in oversized.select("free").distinct().collect()
            ]
            if not free_masks:
                cells = reduce(DataFrame.unionByName, finalized, rows).select(
                    "cell", "fingerprint"
                )
                # A total order ensures that a retried task emits the same edges.
                return cells.repartition("cell").sortWithinPartitions(
                    "cell", "fingerprint"
                )
            finalized.append(rows.join(oversized, ["free", "cell"], "left_anti"))
            rows = self._subdivide(
                rows.join(oversized, ["free", "cell"], "left_semi"), free_masks
            )
            rows = scratch.keep(rows.distinct())

    def _subdivide(self, rows: DataFrame, free_masks: list[int]) -> DataFrame:
        """Explode each row into one cell per smaller set of free families."""
        map_entries = ", ".join(
            f"{mask}, array({', '.join(map(str, self._narrower(mask)))})"
            for mask in free_masks
        )
        offsets = []
        for family, pivots in enumerate(self.pivots().view("i8").tolist()):
            anchor, *others = (f"bit_count(fingerprint ^ {pivot}L)" for pivot in pivots)
            packed = " + ".join(
                f"({other} - {anchor}) * {8**k}" for k, other in enumerate(others)
            )
            offsets.append(f"if(getbit(free, {family}) = 1, 0, {packed})")
        exploded = rows.selectExpr(
            f"explode(map({map_entries})[free]) AS free", "fingerprint"
        )
        return exploded.selectExpr("*", f"xxhash64(free, {', '.join(offsets)}) AS cell")

    def _narrower(self, free_mask: int) -> list[int]:
        """Return submasks such that any ``max_distance`` free families share at least one."""
        families = [
            1 << family for family in range(FAMILIES) if free_mask >> family & 1
        ]
        n_groups = min(self.max_distance + 2, len(families))
        groups = [sum(families[start::n_groups]) for start in range(n_groups)]
        return list(map(sum, itertools.combinations(groups, self.max_distance)))

    def _sweep(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Scan each cell by distance to the first pivot, prune by all pivots, and verify pairs."""
        for rows in _rebatch_by_cell(batches):
            pivot_dists = self.distance_table(rows[:, 1])
            order = np.lexsort((pivot_dists[:, 0], rows[:, 0]))
            (cell, fingerprints), pivot_dists = rows[order].T, pivot_dists[order]
            left = np.arange(len(rows))
            for gap in range(1, len(rows)):
                left = left[left + gap < len(rows)]
                in_range = (
                    pivot_dists[left + gap, 0] - pivot_dists[left, 0]
                    <= self.max_distance
                )
                left = left[(cell[left] == cell[left + gap]) & in_range]
                if not len(left):
                    break
                lower_bound = np.abs(pivot_dists[left] - pivot_dists[left + gap]).max(1)
                candidates = left[lower_bound <= self.max_distance]
                pairs = np.column_stack(
                    [fingerprints[candidates], fingerprints[candidates + gap]]
                )
                distance = np.bitwise_count((pairs[:, 0] ^ pairs[:, 1]).view("u8"))
                yield pairs[distance <= self.max_distance]


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted rows as matrices that end on cell boundaries."""
    pending = np.zeros((0, 2), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate([pending, np.column_stack(batch.columns)])
        complete, pending = np.split(rows, [np.searchsorted(rows[:, 0], rows[-1, 0])])
        yield complete
    yield pending
