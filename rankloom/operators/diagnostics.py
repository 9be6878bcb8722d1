"""Model error reports. Unless noted, they cover only ratings whose ids are in the model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.model import SIDES, Model
from rankloom.operators.blending import add_model_predictions
from rankloom.operators.joins import HotKeys, lookup_join
from rankloom.operators.matrix import RATING_COLUMNS
from rankloom.operators.scoring import residuals
from rankloom.operators.sketching import ROW_COUNT, quantile_sketch, compute_sketches
from rankloom.sources.storage import Scratch, materialize


def error_by_item(
    ratings: DataFrame, model: Model, scratch: Scratch | None = None
) -> DataFrame:
    """Return each item's mean rating, mean residual, MSE and share of the total squared error."""
    item_stats = materialize(
        residuals(ratings, model, known_only=True)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("mean_rating"),
            F.avg("residual").alias("mean_residual"),
            F.avg("squared_error").alias("mse"),
            F.sum("squared_error").alias("error"),
        ),
        scratch,
    )
    total_error = item_stats.agg(F.sum("error")).scalar()
    return item_stats.withColumn(
        "error_share", F.try_divide("error", total_error)
    ).drop("error")


def error_by_user_activity(ratings: DataFrame, model: Model) -> DataFrame:
    """Aggregate errors by ``band``, the user's rating count rounded down to a power of two."""
    return (
        residuals(ratings, model, known_only=True)
        .groupBy("user_id")
        .agg(F.count("*").alias("n"), F.sum("squared_error").alias("error"))
        .groupBy(F.expr("shiftleft(1L, length(bin(n)) - 1) AS band"))
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n").alias("n_ratings"),
            F.expr("sum(error) / sum(n) AS mse"),
            F.expr("avg(error / n) AS mean_user_mse"),
        )
    )


def baseline_errors(
    ratings: DataFrame, model: Model, scratch: Scratch | None = None
) -> DataFrame:
    """Return the MSE and MAE of the model and of the global, user and item mean baselines."""
    # All three baselines can be computed from the counts per id and rating value.
    rating_stats = materialize(
        residuals(ratings, model, known_only=True)
        .selectExpr("*", "stack(2, 'user', user_id, 'item', item_id) AS (side, id)")
        .groupBy("side", "id", "rating")
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(residual * residual) AS squared"),
            F.expr("sum(abs(residual)) AS absolute"),
        ),
        scratch,
    )
    by_user, by_item = (rating_stats.filter(f"side = '{side}'") for side in SIDES)
    mean = F.expr("sum(n * rating) / sum(n) AS mean")

    def evaluate(predictor: str, df: DataFrame) -> DataFrame:
        if "mean" in df.columns:
            df = df.selectExpr(
                "n",
                "n * pow(rating - mean, 2) AS squared",
                "n * abs(rating - mean) AS absolute",
            )
        return df.selectExpr(
            f"'{predictor}' AS predictor",
            "coalesce(sum(n), 0) AS n",
            "sum(squared) / sum(n) AS mse",
            "sum(absolute) / sum(n) AS mae",
        )

    return (
        evaluate("model", by_item)
        .union(
            evaluate(
                "global_mean", by_item.withColumn("mean", by_item.agg(mean).scalar())
            )
        )
        .union(
            evaluate(
                "user_mean", lookup_join(by_user, by_user.groupBy("id").agg(mean), "id")
            )
        )
        .union(
            evaluate(
                "item_mean", lookup_join(by_item, by_item.groupBy("id").agg(mean), "id")
            )
        )
    )


def top_k_errors(ratings: DataFrame, model: Model, k: int) -> DataFrame:
    """Return the ``k`` distinct ratings with the largest squared error, ranked in ``place``."""
    distinct_ratings = ratings.select(*RATING_COLUMNS).distinct()
    entry = "struct(-squared_error AS fit, user_id, item_id, rating, prediction, squared_error)"
    return (
        residuals(distinct_ratings, model, known_only=True, hot=HotKeys(ratings))
        .orderBy(F.desc("squared_error"), *RATING_COLUMNS)
        .limit(k)
        .selectExpr(f"posexplode(sort_array(collect_list({entry}))) AS (pos, entry)")
        .selectExpr("pos + 1 AS place", "entry.*")
        .drop("fit")
    )


def error_quantiles(
    ratings: DataFrame, model: Model, percentiles: Sequence[int], accuracy: int = 5000
) -> DataFrame:
    """Approximate percentiles of the absolute error, with a rank error within ``n / accuracy``."""
    sketch = quantile_sketch("abs(residual)", 3 * accuracy)
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double("errors", fractions).alias("abs_error")
    return (
        compute_sketches(
            residuals(ratings, model, known_only=True), n=ROW_COUNT, errors=sketch
        )
        .filter("n > 0")
        .select(
            "n",
            F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), quantiles)),
        )
        .select("pct", "n", "abs_error")
    )


def sampled_error(
    ratings: DataFrame, model: Model, fraction: float, seed: int
) -> DataFrame:
    """Estimate the mean squared error of all ratings from a sample, with its standard error.

    Only the sample is joined to the model. The prediction for unknown ids is 0.
    """
    return (
        residuals(ratings.sample(fraction, seed), model, hot=HotKeys(ratings))
        .selectExpr(
            "count(*) AS n_sampled",
            "if(count(*) > 1, avg(squared_error), NULL) AS mse_estimate",
            "try_divide(stddev_samp(squared_error), sqrt(count(*))) AS std_error",
        )
        .select(ratings.selectExpr("count(*)").scalar().alias("n"), "*")
    )


def compare_models(ratings: DataFrame, **models: Model) -> DataFrame:
    """Evaluate two named models, of any ranks, on the ratings whose ids are trained in both.

    A zero vector counts as untrained. Returns one row: ``n``, each model's ``mse_<name>`` and
    ``n_<name>_better``, and ``mean_gap``, the mean absolute difference of their predictions.
    """
    first, second = models
    return (
        add_model_predictions(ratings, **models)
        .selectExpr("rating", f"{first}_prediction AS a", f"{second}_prediction AS b")
        .selectExpr(
            "count(*) AS n",
            f"avg(pow(rating - a, 2)) AS mse_{first}",
            f"avg(pow(rating - b, 2)) AS mse_{second}",
            f"count_if(abs(rating - a) < abs(rating - b)) AS n_{first}_better",
            f"count_if(abs(rating - b) < abs(rating - a)) AS n_{second}_better",
            "avg(abs(a - b)) AS mean_gap",
        )
    )
