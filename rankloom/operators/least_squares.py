"""Exact fits of one side's vectors while the other side stays fixed (ridge regression per id)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.arrays import from_matrix, to_matrix
from rankloom.model import SIDES, Model, other_side, stack_sides
from rankloom.operators.joins import HotKeys, lookup_join
from rankloom.operators.matrix import RATING_COLUMNS
from rankloom.operators.panels import Batches, Panel, Panels, Sums, in_batches

FIT_SCHEMA = "id bigint, factors array<double>, n_used bigint"


def fit_side(
    ratings: DataFrame,
    side: str,
    fixed_factors: DataFrame,
    rank: int,
    reg: float,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Fit a vector for each id on one side by minimizing its L2-regularized squared error.

    ``fixed_factors`` holds the other side's vectors; ratings without a match are dropped. Returns
    ``id``, ``factors`` and the rating count ``n_used``. The normal equations are plain sums, so
    Spark pre-aggregates them and no task has to hold all the ratings of an id.
    """
    _require_positive_reg(reg)
    key = f"{other_side(side)}_id"
    triu = np.triu_indices(rank)
    products = ", ".join(f"sum(x[{a}] * x[{b}])" for a, b in zip(*triu))
    targets = ", ".join(f"sum(x[{a}] * rating)" for a in range(rank))

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = to_matrix(batch["products"], len(triu[0])), to_matrix(
                batch["targets"], rank
            )
            factors = _solve_ridge(*sums, reg)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "factors": from_matrix(factors),
                    "n_used": batch["n_used"],
                }
            )

    return (
        lookup_join(
            ratings,
            fixed_factors.selectExpr(f"id AS {key}", "factors AS x"),
            key,
            hot=hot_keys,
        )
        .groupBy(F.col(f"{side}_id").alias("id"))
        .agg(
            F.count("*").alias("n_used"),
            F.expr(f"array({products}) AS products"),
            F.expr(f"array({targets}) AS targets"),
        )
        .mapInArrow(solve_batches, FIT_SCHEMA)
    )


def fitting_panels(
    ratings: DataFrame, side: str, model: Model, hot_keys: HotKeys
) -> Panels | None:
    """Partition ratings into panels for :func:`refit_in_panels`; return None if joins cost less."""
    widths = {
        side: (model.rank + 1) * (model.rank + 2) // 2,
        other_side(side): model.rank,
    }
    return Panels.if_cheaper(ratings.select(*RATING_COLUMNS), model, hot_keys, **widths)


def refit_in_panels(panels: Panels, side: str, model: Model, reg: float) -> DataFrame:
    """Refit one side as in :func:`fit_side`, using ratings whose ids are both in the model."""
    _require_positive_reg(reg)
    rank = model.rank
    fixed_side = other_side(side)
    hot_ids = panels.hot[side]
    triu = list(zip(*np.triu_indices(rank)))
    has_all_fixed_factors = panels.groups[fixed_side] == 1

    def solve(sums: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [sums[:, 0], _solve_ridge(sums[:, 1:-rank], sums[:, -rank:], reg)]
        )

    def aggregate_panel(_: dict[str, int], panel: Panel) -> Iterator[tuple[str, Sums]]:
        ids = panel.ids[side]
        sums = np.zeros((1 + len(triu) + rank, len(ids)))
        for batch, rows in panel.known_ratings():
            x = panel.factors[fixed_side].take(rows[fixed_side], 0).T.copy()
            terms = (
                1.0,
                *(x[a] * x[b] for a, b in triu),
                *(x * batch["rating"].to_numpy()),
            )
            for total, term in zip(sums, terms):
                np.add.at(total, rows[side], term)
        # Solve locally if all of an id's ratings are here, as its vector is smaller than its sums.
        is_rated = sums[0] > 0
        is_complete = ~np.isin(ids, hot_ids) & has_all_fixed_factors
        for rows in in_batches(np.flatnonzero(is_rated & is_complete)):
            yield "solved", (ids[rows], solve(sums.T[rows]))
        for rows in in_batches(np.flatnonzero(is_rated & ~is_complete)):
            yield "sums", (ids[rows], sums.T[rows])

    def finalize(totals: dict[str, Sums]) -> Batches:
        for name, (ids, values) in totals.items():
            for rows in in_batches(np.arange(len(ids))):
                solutions = values[rows] if name == "solved" else solve(values[rows])
                factors = from_matrix(solutions[:, 1:])
                n_used = solutions[:, 0].astype(np.int64)
                yield pa.record_batch(
                    {"id": ids[rows], "factors": factors, "n_used": n_used}
                )

    pruned_sides = (
        model.side(s).select("id") if s == side else model.side(s) for s in SIDES
    )
    return panels.add_up(
        Model(*pruned_sides, rank), aggregate_panel, finalize, FIT_SCHEMA
    )


def fold_in(ratings: DataFrame, model: Model, reg: float) -> DataFrame:
    """Fit vectors for new ids against the model's existing vectors, and stack both sides."""
    hot_keys = HotKeys(ratings)

    def fit_new_ids(side: str) -> DataFrame:
        known_ids = model.side(side).selectExpr(f"id AS {side}_id")
        unmatched = lookup_join(ratings, known_ids, f"{side}_id", "left_anti", hot_keys)
        return fit_side(
            unmatched, side, model.side(other_side(side)), model.rank, reg, hot_keys
        )

    return stack_sides(*map(fit_new_ids, SIDES))


def _require_positive_reg(reg: float) -> None:
    if reg <= 0:
        raise ValueError(f"reg must be positive for the fit to be unique, not {reg}")


def _solve_ridge(products: np.ndarray, targets: np.ndarray, reg: float) -> np.ndarray:
    """Solve one ridge regression per row, from the upper triangle of its normal equations."""
    n_rows, rank = targets.shape
    gram = np.empty((n_rows, rank, rank))
    triu = np.triu_indices(rank)
    gram[:, *triu] = gram[:, *triu[::-1]] = products
    return np.linalg.solve(gram + reg * np.eye(rank), targets[:, :, None])[:, :, 0]
