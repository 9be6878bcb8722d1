"""Model blending: score the same ratings with multiple models and fit a linear ensemble."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.vectors import is_zero
from rankloom.model import SIDES, Model
from rankloom.operators.scoring import Predictor

INTERCEPT = "intercept"


def add_model_predictions(ratings: DataFrame, **models: Model) -> DataFrame:
    """Add ``<name>_prediction`` for two named models, keeping rows whose ids are trained in both.

    The models may differ in rank. A zero vector counts as untrained.
    """
    first, second = models.values()

    def concat_factors(side: str) -> DataFrame:
        left, right = (
            model.side(side)
            .filter(~is_zero("factors"))
            .selectExpr("id", f"factors AS {name}")
            for name, model in (("head", first), ("tail", second))
        )
        return left.join(right, "id").selectExpr("id", "concat(head, tail) AS factors")

    # Concatenate the two models' factors so the vectors are looked up only once per rating.
    combined = Model(*map(concat_factors, SIDES), first.rank + second.rank)
    spans = dict(zip(models, (range(first.rank), range(first.rank, combined.rank))))
    predictor = Predictor(ratings, like=replace(first, rank=combined.rank))
    return predictor.known(
        combined, **{f"{name}_prediction": span for name, span in spans.items()}
    )


def fit_blend(df: DataFrame, columns: Sequence[str], reg: float) -> dict[str, float]:
    """Fit a ridge regression of ``rating`` on ``columns`` and return the weights and intercept.

    The intercept is regularized too, so all weights are 0 for empty input.
    """
    if reg <= 0:
        raise ValueError(f"reg must be positive for the fit to be unique, not {reg}")
    terms = ["1D", *columns]
    sums = (f"coalesce(sum({a} * {b}), 0D)" for a in terms for b in (*terms, "rating"))
    equations = np.reshape(df.selectExpr(*sums).first(), (len(terms), -1))
    weights = np.linalg.solve(
        equations[:, :-1] + reg * np.eye(len(terms)), equations[:, -1]
    )
    return dict(zip([INTERCEPT, *columns], weights.tolist()))


def blended_prediction(weights: dict[str, float]) -> Column:
    """Return the blended prediction as a column. The value is not clipped."""
    terms = (
        weight * F.col(name) for name, weight in weights.items() if name != INTERCEPT
    )
    return sum(terms, F.lit(weights[INTERCEPT]))
