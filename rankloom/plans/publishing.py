"""Apply logged vector updates to the serving model."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rankloom.functions.vectors import dot
from rankloom.model import SIDES, Model
from rankloom.operators.factors import apply_updates
from rankloom.operators.joins import HotKeys, lookup_join
from rankloom.operators.matrix import valid_ratings
from rankloom.session import create_local_df
from rankloom.sources.models import ModelStore, materialize_model
from rankloom.sources.storage import Scratch


def merge_updates(store: ModelStore, updates: DataFrame) -> Model:
    """Upsert stacked updates into the serving model by id and publish the result."""
    current_model = store.current()
    merged_df = apply_updates(current_model.stacked(), updates, current_model.rank)
    return store.publish(Model.from_stacked(merged_df, current_model.rank))


def promote_if_better(
    ratings: DataFrame, saved_model: Model, updates: DataFrame, store: ModelStore
) -> DataFrame:
    """Evaluate a model with and without stacked updates, and publish the better of the two.

    The updated model is promoted only if its MSE over all valid ratings is strictly lower.
    Predictions for unknown ids default to 0. Returns one row each for ``saved`` and ``updated``.
    """
    spark = ratings.sparkSession
    rank = saved_model.rank
    saved_df = saved_model.stacked().selectExpr("side", "id", "factors AS saved")
    joined_df = (
        apply_updates(saved_model.stacked(), updates, rank)
        .selectExpr("side", "id", "factors AS updated", "round_no")
        .join(saved_df, ["side", "id"], "left")
    )
    with Scratch(spark) as scratch:
        candidates = materialize_model(joined_df, rank, scratch)
        metrics = _score_candidates(valid_ratings(ratings), candidates)
        should_promote = (
            metrics.saved.mse is not None and metrics.updated.mse < metrics.saved.mse
        )
        updated_df = candidates.stacked().selectExpr(
            "side", "id", "updated AS factors", "round_no"
        )
        store.publish(
            Model.from_stacked(updated_df, rank) if should_promote else saved_model
        )
    return create_local_df(
        spark,
        [
            ("saved", *metrics.saved, not should_promote),
            ("updated", *metrics.updated, should_promote),
        ],
        "model_name string, n_users bigint, n_items bigint,"
        " n_unknown bigint, mse double, published boolean",
    )


def _score_candidates(ratings: DataFrame, candidates: Model) -> Row:
    """Score the ``saved`` and ``updated`` vectors in one pass, so identical models tie exactly."""
    hot_keys = HotKeys(ratings)
    candidate_names = ("saved", "updated")
    for side in SIDES:
        vector_exprs = (f"{name} AS {side}_{name}" for name in candidate_names)
        factors_df = candidates.side(side).selectExpr(f"id AS {side}_id", *vector_exprs)
        ratings = lookup_join(ratings, factors_df, f"{side}_id", "left", hot_keys)

    def build_metrics(name: str) -> Column:
        prediction = dot(f"user_{name}", f"item_{name}", candidates.rank)
        return F.struct(
            *(
                candidates.side(side).agg(F.count(name)).scalar().alias(f"n_{side}s")
                for side in SIDES
            ),
            F.count_if(prediction.isNull()).alias("n_unknown"),
            F.avg((F.col("rating") - F.coalesce(prediction, F.lit(0.0))) ** 2).alias(
                "mse"
            ),
        ).alias(name)

    return ratings.agg(*map(build_metrics, candidate_names)).first()
