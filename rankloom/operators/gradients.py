"""Gradients of the training objective ``sum((rating - w.h)**2) + reg * (|W|**2 + |H|**2)``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.arrays import from_matrix
from rankloom.functions.vectors import dot
from rankloom.model import SIDES, Model, other_side
from rankloom.operators.joins import HotKeys, lookup_join
from rankloom.operators.matrix import RATING_COLUMNS, id_counts
from rankloom.operators.panels import Batches, Panel, Panels, Sums, in_batches
from rankloom.operators.scoring import attach_factors
from rankloom.sources.models import materialize_model
from rankloom.sources.storage import Scratch


def gradients(
    ratings: DataFrame, model: Model, reg: float, scratch: Scratch | None = None
) -> DataFrame:
    """Add the vectors ``grad_w`` and ``grad_h`` to the ratings whose ids are in the model.

    A vector's penalty is split evenly over all of its ratings, including those with an unknown id.
    """
    hot = HotKeys(ratings)
    with_counts = model.stacked().join(id_counts(ratings), ["side", "id"])
    materialized = materialize_model(
        with_counts, model.rank, scratch or Scratch(ratings.sparkSession)
    )
    users = materialized.users.selectExpr("id AS user_id", "factors AS w", "n AS n_w")
    items = materialized.items.selectExpr("id AS item_id", "factors AS h", "n AS n_h")

    def build_gradient_expr(vector_col: str, other_col: str) -> str:
        terms = (
            f"-2 * error * {other_col}[{j}] + {2.0 * reg}D / n_{vector_col} * {vector_col}[{j}]"
            for j in range(model.rank)
        )
        return f"array({', '.join(terms)}) AS grad_{vector_col}"

    return (
        lookup_join(
            lookup_join(ratings, users, "user_id", hot=hot), items, "item_id", hot=hot
        )
        .withColumn("error", F.col("rating") - dot("w", "h", model.rank))
        .selectExpr(
            *ratings.columns,
            build_gradient_expr("w", "h"),
            build_gradient_expr("h", "w"),
        )
    )


def gradient_panels(ratings: DataFrame, model: Model, hot: HotKeys) -> Panels | None:
    """Build rating panels for :func:`summed_gradients`, or return None if joins are cheaper."""
    width = 2 * model.rank + 2
    return Panels.if_cheaper(
        ratings.select(*RATING_COLUMNS), model, hot, user=width, item=width
    )


def summed_gradients(
    ratings: DataFrame,
    model: Model,
    reg: float,
    hot: HotKeys | None = None,
    panels: Panels | None = None,
) -> DataFrame:
    """Compute the full ``gradient`` per ``side`` and ``id`` over the ratings with known ids.

    Each row also includes the id's ``factors``, rating count ``n`` and total ``squared_error``.
    If the ratings' ``panels`` are given, aggregate within them to avoid two joins.
    """
    if panels is not None:
        return _sum_gradients_in_panels(panels, model, reg)
    dims = range(model.rank)
    factors_sql = ", ".join(f"first(own[{j}])" for j in dims)
    gradient_sql = ", ".join(
        f"2 * ({float(reg)}D * first(own[{j}]) - sum(error * partner[{j}]))"
        for j in dims
    )
    return (
        attach_factors(ratings, model, known_only=True, hot=hot)
        .withColumn("error", F.col("rating") - dot("w", "h", model.rank))
        .selectExpr(
            "error",
            "stack(2, 'user', user_id, w, h, 'item', item_id, h, w) AS (side, id, own, partner)",
        )
        .groupBy("side", "id")
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(error * error) AS squared_error"),
            F.expr(f"array({factors_sql}) AS factors"),
            F.expr(f"array({gradient_sql}) AS gradient"),
        )
    )


def regularized_objective(ratings: DataFrame, model: Model, reg: float) -> DataFrame:
    """Return one row with the objective, its two terms and its gradient norm, over known ids."""
    hot = HotKeys(ratings)
    return (
        summed_gradients(ratings, model, reg, hot, gradient_panels(ratings, model, hot))
        .withColumns(
            {
                "size": dot("factors", "factors", model.rank),
                "slope": dot("gradient", "gradient", model.rank),
            }
        )
        .selectExpr(
            "coalesce(sum(n) FILTER (WHERE side = 'user'), 0) AS n",
            "coalesce(sum(squared_error) FILTER (WHERE side = 'user'), 0D) AS squared_error",
            f"coalesce({float(reg)}D * sum(size), 0D) AS penalty",
            "coalesce(sqrt(sum(slope)), 0D) AS gradient_norm",
        )
        .selectExpr(
            "n",
            "squared_error",
            "penalty",
            "squared_error + penalty AS objective",
            "gradient_norm",
        )
    )


def _sum_gradients_in_panels(panels: Panels, model: Model, reg: float) -> DataFrame:
    rank = model.rank
    groups = panels.groups
    hot = panels.hot

    def compute_partial_sums(
        coords: dict[str, int], panel: Panel
    ) -> Iterator[tuple[str, Sums]]:
        sums = {side: np.zeros((2 + rank, len(panel.ids[side]))) for side in SIDES}
        for batch, rows in panel.known_ratings():
            vectors = {side: panel.factors[side].take(rows[side], 0) for side in SIDES}
            error = batch["rating"].to_numpy() - np.vecdot(*vectors.values())
            for side in SIDES:
                terms = 1.0, error * error, *(error * vectors[other_side(side)].T)
                for total, term in zip(sums[side], terms):
                    np.add.at(total, rows[side], term)
        for side, other in zip(SIDES, SIDES[::-1]):
            ids = panel.ids[side]
            for rows in in_batches(np.flatnonzero(sums[side][0])):
                yield side, (ids[rows], sums[side].T[rows])
            # A vector is replicated across panels, so exactly one of them emits it.
            is_owner = ids % groups[other] == coords[other]
            is_owner &= ~np.isin(ids, hot[side]) | (coords[side] == 0)
            for rows in in_batches(np.flatnonzero(is_owner)):
                yield f"{side} factors", (ids[rows], panel.factors[side][rows])

    def finalize_gradients(totals: dict[str, Sums]) -> Batches:
        for side in filter(totals.__contains__, SIDES):
            (ids, sums), (all_ids, vectors) = totals[side], totals[f"{side} factors"]
            for rows in in_batches(np.arange(len(ids))):
                factors = vectors[all_ids.searchsorted(ids[rows])]
                yield pa.record_batch(
                    {
                        "side": pa.repeat(side, len(rows)),
                        "id": ids[rows],
                        "n": sums[rows, 0].astype(np.int64),
                        "squared_error": sums[rows, 1],
                        "factors": from_matrix(factors),
                        "gradient": from_matrix(2 * (reg * factors - sums[rows, 2:])),
                    }
                )

    schema = (
        "side string, id bigint, n bigint, squared_error double,"
        " factors array<double>, gradient array<double>"
    )
    return panels.add_up(model, compute_partial_sums, finalize_gradients, schema)
