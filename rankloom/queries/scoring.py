"""Prediction, evaluation and error analysis queries for the saved model."""

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions.vectors import explode_factors
from rankloom.operators import diagnostics, gradients, scoring
from rankloom.operators.joins import HotKeys
from rankloom.operators.matrix import RATING_COLUMNS
from rankloom.queries.dataset import (
    DOT_SQL,
    FACTOR_NO_SQL,
    MODEL_SQL,
    REG_PARAM,
    SAVED_RANK,
    SCORED_SQL,
    ratings,
    load_saved_model,
)
from rankloom.sources.tables import read_table

REQUESTED_SQL = f"""{MODEL_SQL}, requested AS (
    SELECT * FROM (SELECT DISTINCT user_id, item_id FROM score_requests)
    LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""


def attach_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both vectors to each requested pair, one row per factor; null for unknown ids."""
    pairs, hot_keys = _load_requested_pairs(spark, data_dir)
    null_vector = f"array_repeat(double(NULL), {SAVED_RANK})"
    joined = scoring.attach_factors(
        pairs, load_saved_model(spark, data_dir), hot=hot_keys
    ).selectExpr(
        "user_id",
        "item_id",
        f"coalesce(w, {null_vector}) AS w",
        f"coalesce(h, {null_vector}) AS h",
    )
    return explode_factors(joined, w_value="w", h_value="h")


ATTACHED_FACTORS_SQL = f"""WITH {REQUESTED_SQL}
SELECT user_id, item_id, factor_no, w[factor_no] AS w_value, h[factor_no] AS h_value
FROM (SELECT *, {FACTOR_NO_SQL} FROM requested)"""


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating for each requested pair, defaulting to 0 if either id is unknown."""
    pairs, hot_keys = _load_requested_pairs(spark, data_dir)
    return scoring.predict(pairs, load_saved_model(spark, data_dir), hot=hot_keys)


PREDICTED_PAIRS_SQL = f"""WITH {REQUESTED_SQL}
SELECT user_id, item_id, coalesce({DOT_SQL}, 0) AS prediction,
       w IS NOT NULL AND h IS NOT NULL AS is_known
FROM requested"""


def rating_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction, residual and squared error for each rating."""
    scored = scoring.residuals(
        ratings(spark, data_dir), load_saved_model(spark, data_dir)
    )
    return scored.select(*RATING_COLUMNS, "prediction", "residual", "squared_error")


RATING_RESIDUALS_SQL = f"""WITH {SCORED_SQL}
SELECT user_id, item_id, rating, prediction, residual, residual ** 2 AS squared_error FROM scored"""


def rating_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's gradients for its user and item vectors, one row per factor."""
    ratings_df = ratings(spark, data_dir).select(*RATING_COLUMNS)
    gradients_df = gradients.gradients(
        ratings_df, load_saved_model(spark, data_dir), REG_PARAM
    )
    return explode_factors(gradients_df, grad_w="grad_w", grad_h="grad_h")


RATING_GRADIENTS_SQL = f"""WITH {SCORED_SQL}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_user,
           count(*) OVER (PARTITION BY item_id) AS n_item
    FROM scored
)
SELECT user_id, item_id, rating, factor_no,
       -2 * residual * h[factor_no] + 0.2 / n_user * w[factor_no] AS grad_w,
       -2 * residual * w[factor_no] + 0.2 / n_item * h[factor_no] AS grad_h
FROM (SELECT *, {FACTOR_NO_SQL} FROM counted WHERE is_known)"""


def nonzero_squared_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's training loss: the sum of squared errors on non-zero ratings."""
    return scoring.nonzero_squared_loss(
        ratings(spark, data_dir), load_saved_model(spark, data_dir)
    )


NONZERO_SQUARED_LOSS_SQL = f"""WITH {SCORED_SQL}
SELECT count(*) AS n, coalesce(sum(residual ** 2), 0) AS loss FROM scored WHERE rating != 0"""


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE on observed entries, with duplicates both summed and scored individually."""
    return scoring.reconstruction_error(
        ratings(spark, data_dir), load_saved_model(spark, data_dir)
    )


RECONSTRUCTION_ERROR_SQL = f"""WITH {SCORED_SQL}
SELECT count(*) AS n, count(*) FILTER (NOT is_known) AS n_unknown,
       avg((total - prediction) ** 2) AS mse, avg(residual ** 2) AS mse_each
FROM (SELECT *, sum(rating) OVER (PARTITION BY user_id, item_id) AS total FROM scored)"""


def regularized_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training objective and its gradient norm, a measure of convergence."""
    model = load_saved_model(spark, data_dir)
    return gradients.regularized_objective(ratings(spark, data_dir), model, REG_PARAM)


REGULARIZED_OBJECTIVE_SQL = f"""WITH {SCORED_SQL}, terms AS (
    SELECT user_id, item_id, residual, {FACTOR_NO_SQL}, unnest(w) AS a, unnest(h) AS b FROM known
), elements AS (
    SELECT a AS x, 0.2 * a - 2 * sum(residual * b) AS slope
    FROM terms GROUP BY user_id, factor_no, a
    UNION ALL SELECT b, 0.2 * b - 2 * sum(residual * a) FROM terms GROUP BY item_id, factor_no, b
), totals AS (
    SELECT (SELECT count(*) FROM known) AS n,
           (SELECT coalesce(sum(residual ** 2), 0) FROM known) AS squared_error,
           coalesce(0.1 * sum(x ** 2), 0) AS penalty,
           coalesce(sqrt(sum(slope ** 2)), 0) AS gradient_norm
    FROM elements
)
SELECT n, squared_error, penalty, squared_error + penalty AS objective, gradient_norm FROM totals"""


def error_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's error metrics and its share of the total squared error."""
    return diagnostics.error_by_item(
        ratings(spark, data_dir), load_saved_model(spark, data_dir)
    )


ERROR_BY_ITEM_SQL = f"""WITH {SCORED_SQL}
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating, avg(residual) AS mean_residual,
       avg(residual ** 2) AS mse,
       sum(residual ** 2) / (SELECT nullif(sum(residual ** 2), 0) FROM known) AS error_share
FROM known GROUP BY item_id"""


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE for users grouped into power-of-two buckets by rating count."""
    model = load_saved_model(spark, data_dir)
    return diagnostics.error_by_user_activity(ratings(spark, data_dir), model)


ERROR_BY_USER_ACTIVITY_SQL = f"""WITH {SCORED_SQL}
SELECT (2 ** floor(log2(n)))::BIGINT AS band, count(*) AS n_users, sum(n)::BIGINT AS n_ratings,
       sum(n * own_mse) / sum(n) AS mse, avg(own_mse) AS mean_user_mse
FROM (SELECT count(*) AS n, avg(residual ** 2) AS own_mse FROM known GROUP BY user_id)
GROUP BY band"""


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with global, user and item mean baselines on the same ratings."""
    return diagnostics.baseline_errors(
        ratings(spark, data_dir), load_saved_model(spark, data_dir)
    )


BASELINE_ERRORS_SQL = f"WITH {SCORED_SQL} " + " UNION ALL ".join(
    f"""SELECT '{predictor}' AS predictor, count(*) AS n, avg(e ** 2) AS mse, avg(abs(e)) AS mae
        FROM (SELECT rating - {prediction} AS e FROM known)"""
    for predictor, prediction in {
        "model": "prediction",
        "global_mean": "avg(rating) OVER ()",
        "user_mean": "avg(rating) OVER (PARTITION BY user_id)",
        "item_mean": "avg(rating) OVER (PARTITION BY item_id)",
    }.items()
)


def worst_fit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 ratings with the largest errors, to help find bad ratings or vectors."""
    return diagnostics.top_k_errors(
        ratings(spark, data_dir), load_saved_model(spark, data_dir), 100
    )


WORST_FIT_RATINGS_SQL = f"""WITH {SCORED_SQL}
SELECT row_number() OVER (ORDER BY squared_error DESC, user_id, item_id, rating)::INT AS place, *
FROM (SELECT DISTINCT user_id, item_id, rating, prediction, residual * residual AS squared_error
      FROM known)
QUALIFY place <= 100"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the absolute error to show its distribution."""
    model = load_saved_model(spark, data_dir)
    return diagnostics.error_quantiles(
        ratings(spark, data_dir), model, (25, 50, 75, 90, 99)
    )


def sampled_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the MSE from a 10% random sample of the ratings."""
    model = load_saved_model(spark, data_dir)
    return diagnostics.sampled_error(
        ratings(spark, data_dir), model, fraction=0.1, seed=42
    )


def _load_requested_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, HotKeys]:
    requests = (
        read_table(spark, data_dir, "score_requests")
        .select("user_id", "item_id")
        .dropna()
    )
    return requests.distinct(), HotKeys(requests)
