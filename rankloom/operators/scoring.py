"""Predictions and error metrics for a trained model on given (user, item) pairs.

Rows whose user or item has no factor vector are either dropped (``known_only``) or predicted as 0,
matching the zero vectors that fill gaps in a dense factor file. ``is_known`` is false for them.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.vectors import dot
from rankloom.model import SIDES, Model
from rankloom.operators.joins import HotKeys, lookup_join
from rankloom.operators.panels import Batches, Panel, Panels


class Predictor:
    """Scores one DataFrame of pairs with any number of models no larger than ``like``.

    Unless joins are cheaper, the pairs are shuffled once for all models, without factor vectors.
    ``n_models`` is the number of models scored concurrently. If the pairs are expensive to compute,
    pass their upstream DataFrame as ``source`` to use it for hot key detection and row counts.
    """

    def __init__(
        self,
        pairs: DataFrame,
        like: Model,
        n_models: int = 1,
        source: DataFrame | None = None,
    ):
        self._pairs = pairs
        self._hot = HotKeys(source or pairs)
        widths = dict.fromkeys(SIDES, like.rank)
        self._panels = Panels.if_cheaper(
            pairs, like, self._hot, n_models, source, **widths
        )

    def predict(self, model: Model) -> DataFrame:
        """Return all pairs with the columns that :func:`predict` adds."""
        if self._panels is None:
            return predict(self._pairs, model, hot=self._hot)

        def predict_panel(panel: Panel) -> Batches:
            for batch, rows in panel.ratings():
                is_known, predictions = (rows["user"] >= 0) & (
                    rows["item"] >= 0
                ), np.zeros(len(batch))
                terms = np.multiply(
                    *(panel.factors[s].take(rows[s][is_known], 0) for s in SIDES)
                ).T
                predictions[is_known] = reduce(np.add, terms)
                batch = batch.append_column("prediction", pa.array(predictions))
                yield batch.append_column("is_known", pa.array(is_known))

        schema = f"{self._pairs.schema.toDDL()}, prediction double, is_known boolean"
        # Pairs with a null id are not assigned to any panel, so add them back separately.
        null_id_pairs = self._pairs.filter("user_id IS NULL OR item_id IS NULL")
        scored_pairs = self._panels.map(model, predict_panel, schema)
        return scored_pairs.union(null_id_pairs.selectExpr("*", "0D", "false"))

    def known(self, model: Model, **factor_ranges: range) -> DataFrame:
        """Return the pairs whose user and item are both in the model.

        Each keyword argument adds a column with the dot product over that range of factors.
        """
        if self._panels is None:
            joined = attach_factors(self._pairs, model, known_only=True, hot=self._hot)
            dot_cols = (
                dot("w", "h", len(r), r.start).alias(name)
                for name, r in factor_ranges.items()
            )
            return joined.select(*self._pairs.columns, *dot_cols)

        def compute_dot_products(panel: Panel) -> Batches:
            for batch, rows in panel.known_ratings():
                terms = np.multiply(
                    *(panel.factors[s].take(rows[s], 0) for s in SIDES)
                ).T
                for name, factor_range in factor_ranges.items():
                    batch = batch.append_column(
                        name, pa.array(reduce(np.add, terms[factor_range]))
                    )
                yield batch

        extra_fields = "".join(f", `{name}` double" for name in factor_ranges)
        return self._panels.map(
            model, compute_dot_products, self._pairs.schema.toDDL() + extra_fields
        )

    def squared_errors(self, model: Model) -> DataFrame:
        """Return the rated pairs known to the model, with ``prediction`` and ``squared_error``."""
        predictions = self.known(model, prediction=range(model.rank))
        residual = F.col("rating") - F.col("prediction")
        return predictions.withColumn("squared_error", residual * residual)


def known_ratings(
    ratings: DataFrame, model: Model, hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose user and item both have a factor vector."""
    hot, filtered = hot or HotKeys(ratings), ratings
    for side in SIDES:
        ids = model.side(side).selectExpr(f"id AS {side}_id")
        filtered = lookup_join(filtered, ids, f"{side}_id", "left_semi", hot)
    return filtered.select(*ratings.columns)


def attach_factors(
    pairs: DataFrame, model: Model, known_only: bool = False, hot: HotKeys | None = None
) -> DataFrame:
    """Add the user vector ``w`` and the item vector ``h``, each null for an unknown id.

    If the pairs are expensive to compute, pass the hot keys of their upstream DataFrame as ``hot``.
    """
    hot = hot or HotKeys(pairs)
    how = "inner" if known_only else "left"
    users = model.users.selectExpr("id AS user_id", "factors AS w")
    items = model.items.selectExpr("id AS item_id", "factors AS h")
    joined = lookup_join(
        lookup_join(pairs, users, "user_id", how, hot), items, "item_id", how, hot
    )
    return joined.select(*pairs.columns, "w", "h")


def predict(
    pairs: DataFrame, model: Model, known_only: bool = False, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``prediction`` and ``is_known`` columns. Predictions are not rounded or clipped."""
    return attach_factors(pairs, model, known_only, hot).select(
        *pairs.columns,
        F.coalesce(dot("w", "h", model.rank), F.lit(0.0)).alias("prediction"),
        F.expr("w IS NOT NULL AND h IS NOT NULL AS is_known"),
    )


def residuals(
    ratings: DataFrame,
    model: Model,
    known_only: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``residual`` (rating - prediction) and ``squared_error`` to :func:`predict` output."""
    return (
        predict(ratings, model, known_only, hot)
        .selectExpr("*", "rating - prediction AS residual")
        .selectExpr("*", "residual * residual AS squared_error")
    )


def mean_squared_error(
    ratings: DataFrame, model: Model, known_only: bool = False
) -> DataFrame:
    """Return one row with the observation counts ``n`` and ``n_unknown``, and the ``mse``."""
    return residuals(ratings, model, known_only).selectExpr(
        "count(*) AS n",
        "count_if(NOT is_known) AS n_unknown",
        "avg(squared_error) AS mse",
    )


def nonzero_squared_loss(ratings: DataFrame, model: Model) -> DataFrame:
    """Return one row with the number of non-zero ratings and the sum of their squared errors."""
    return residuals(ratings.filter("rating != 0"), model).selectExpr(
        "count(*) AS n", "coalesce(sum(squared_error), 0D) AS loss"
    )


def reconstruction_error(
    ratings: DataFrame, model: Model, known_only: bool = False
) -> DataFrame:
    """Return one row with the total observation count ``n``, ``n_unknown`` and two MSE metrics.

    ``mse`` compares each observation's prediction with the *sum* of the ratings for its (user,
    item) pair, which is the entry of a sparse matrix built from the observations. ``mse_each``
    compares it with the observation's own rating. With ``known_only``, both metrics exclude
    observations with an unknown user or item.
    """
    pair_stats = ratings.groupBy("user_id", "item_id").agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.var_pop("rating").alias("spread"),
    )
    weight = "if(is_known, n, NULL)" if known_only else "n"

    def weighted_mean_sql(error_expr: str) -> str:
        return f"sum({weight} * ({error_expr})) / sum({weight})"

    return (
        Predictor(pair_stats, model, source=ratings)
        .predict(model)
        .selectExpr(
            "coalesce(sum(n), 0) AS n",
            "coalesce(sum(if(is_known, 0, n)), 0) AS n_unknown",
            f"{weighted_mean_sql('pow(total - prediction, 2)')} AS mse",
            f"{weighted_mean_sql('spread + pow(total / n - prediction, 2)')} AS mse_each",
        )
    )
