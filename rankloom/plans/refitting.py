"""Two order-independent trainers that serve as baselines for stochastic gradient descent.

Both start from a model, train on the ratings whose ids are in it, and return those ids' vectors.
The result is materialized in ``scratch`` if given, or in a new directory that is not cleaned up.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from rankloom.model import SIDES, Model, other_side
from rankloom.operators.gradients import gradient_panels, summed_gradients
from rankloom.operators.joins import HotKeys
from rankloom.operators.least_squares import fit_side, fitting_panels, refit_in_panels
from rankloom.operators.matrix import RATING_COLUMNS, valid_ratings
from rankloom.operators.scoring import known_ratings
from rankloom.sources.models import materialize_model
from rankloom.sources.storage import Scratch


def batch_gradient_descent(
    ratings: DataFrame,
    model: Model,
    iterations: int,
    beta: float,
    reg: float,
    tau0: float = 100.0,
    scratch: Scratch | None = None,
) -> Model:
    """Descend each vector's mean gradient with step ``(tau0 + t) ** -beta`` at iteration ``t``."""
    spark = ratings.sparkSession
    valid_df = valid_ratings(ratings)
    hot_keys = HotKeys(valid_df)
    panels = gradient_panels(valid_df, model, hot_keys)
    with Scratch(spark) as temp_scratch:
        if panels is None:
            valid_df = _range_partition_by_user(valid_df, temp_scratch)
        for iteration in range(iterations):
            step_expr = f"{(tau0 + iteration) ** -beta}D / n"
            updated_df = summed_gradients(
                valid_df, model, reg, hot_keys, panels
            ).selectExpr(
                "side",
                "id",
                f"zip_with(factors, gradient, (x, g) -> x - {step_expr} * g) AS factors",
            )
            target_scratch = (
                temp_scratch
                if iteration < iterations - 1
                else scratch or Scratch(spark)
            )
            model = materialize_model(updated_df, model.rank, target_scratch)
    return model


def alternating_refit(
    ratings: DataFrame,
    model: Model,
    iterations: int,
    reg: float,
    scratch: Scratch | None = None,
) -> Model:
    """Run alternating least squares (ALS), users then items. The objective never increases."""
    spark, rank, valid_df = ratings.sparkSession, model.rank, valid_ratings(ratings)
    hot_keys = HotKeys(valid_df)
    panels = {side: fitting_panels(valid_df, side, model, hot_keys) for side in SIDES}

    def refit_side(side: str, current_model: Model) -> DataFrame:
        if panels[side] is None:
            return fit_side(
                valid_df,
                side,
                current_model.side(other_side(side)),
                rank,
                reg,
                hot_keys,
            )
        return refit_in_panels(panels[side], side, current_model, reg)

    with Scratch(spark) as temp_scratch:
        if None in panels.values():
            valid_df = _range_partition_by_user(
                known_ratings(valid_df, model, hot_keys), temp_scratch
            )
        for iteration in range(iterations):
            target_scratch = (
                temp_scratch
                if iteration < iterations - 1
                else scratch or Scratch(spark)
            )
            model = replace(
                model,
                users=target_scratch.keep(refit_side("user", model).drop("n_used")),
            )
            model = replace(
                model,
                items=target_scratch.keep(refit_side("item", model).drop("n_used")),
            )
    return model


def _range_partition_by_user(ratings: DataFrame, scratch: Scratch) -> DataFrame:
    """Co-locate each user's ratings so that partial aggregation shrinks every later shuffle.

    Range partitioning on all columns lets a user with many ratings span several partitions.
    """
    partitioned_df = ratings.select(*RATING_COLUMNS).repartitionByRange(*RATING_COLUMNS)
    return scratch.keep(partitioned_df.sortWithinPartitions("user_id"))
