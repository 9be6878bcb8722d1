"""The sparse ratings matrix, a table of ``user_id``, ``item_id`` and ``rating``.

A missing cell is unobserved, not zero, and a cell may have multiple observations. Except for
:func:`matrix_shape`, the operators expect input already filtered by :func:`valid_ratings`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.vectors import is_finite
from rankloom.operators.sketching import (
    ROW_COUNT,
    distinct_count_sketch,
    frequent_items_sketch,
    compute_sketches,
)
from rankloom.session import get_shuffle_partitions

RATING_COLUMNS = ("user_id", "item_id", "rating")
COPIES_PER_ROW = 20_000


def is_valid_rating() -> Column:
    """Return a predicate matching rows with non-null ids and a finite rating."""
    return F.expr("user_id IS NOT NULL AND item_id IS NOT NULL") & is_finite("rating")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that are valid for training or scoring."""
    return ratings.filter(is_valid_rating())


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a ``reason`` column."""
    return ratings.filter(~is_valid_rating()).selectExpr(
        "*",
        """CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN item_id IS NULL THEN 'no_item'
                ELSE 'no_finite_rating' END AS reason""",
    )


def user_counts(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` for each ``user_id``."""
    return ratings.groupBy("user_id").agg(F.count("*").alias("n"))


def item_counts(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` for each ``item_id``."""
    return ratings.groupBy("item_id").agg(F.count("*").alias("n"))


def id_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and per item in one pass, returning ``side``, ``id`` and ``n``."""
    return (
        ratings.selectExpr("stack(2, true, user_id, false, item_id) AS (is_user, id)")
        .groupBy("is_user", "id")
        .count()
        .selectExpr("if(is_user, 'user', 'item') AS side", "id", "count AS n")
    )


def sum_duplicates(ratings: DataFrame) -> DataFrame:
    """Aggregate to one row per user-item pair, with the rating sum and count ``n``."""
    return ratings.groupBy("user_id", "item_id").agg(
        F.sum("rating").alias("rating"), F.count("*").alias("n")
    )


def with_copy_numbers(
    ratings: DataFrame, hot_ids: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Add ``copy_no`` to distinguish duplicate rows whose user and item are both hot.

    No key derived from their values could distribute these rows across tasks. Other rows get 0.
    """
    with_default = ratings.selectExpr("*", "0L AS copy_no")
    columns = ratings.columns
    if not (hot_ids.get("user") and hot_ids.get("item")):
        return with_default
    in_hot_cell = F.col("user_id").isin(hot_ids["user"]) & F.col("item_id").isin(
        hot_ids["item"]
    )
    last_copy = f"least(count, first_copy + {COPIES_PER_ROW}) - 1"
    numbered = (
        ratings.filter(in_hot_cell)
        .groupBy(*columns)
        .count()
        .selectExpr(
            "*", f"explode(sequence(0L, count - 1, {COPIES_PER_ROW}L)) AS first_copy"
        )
        .repartition(
            get_shuffle_partitions(ratings.sparkSession), *columns, "first_copy"
        )
        .selectExpr(*columns, f"explode(sequence(first_copy, {last_copy})) AS copy_no")
    )
    return with_default.filter(~in_hot_cell).union(numbered)


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Return one row of exact statistics: ratings, skipped rows, ids, cells and density."""
    is_valid = is_valid_rating()
    # Group invalid rows under null ids so that the same scan counts them too.
    cells = ratings.groupBy(
        F.when(is_valid, F.col("user_id")).alias("user_id"),
        F.when(is_valid, F.col("item_id")).alias("item_id"),
    ).agg(F.count("*").alias("n"), F.expr("count_if(rating = 0) AS n_zero"))
    return cells.selectExpr(
        "coalesce(sum(if(user_id IS NULL, 0, n)), 0) AS n_ratings",
        "coalesce(sum(if(user_id IS NULL, n, 0)), 0) AS n_skipped",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT item_id) AS n_items",
        "max(user_id) AS max_user_id",
        "max(item_id) AS max_item_id",
        "count(user_id) AS n_cells",
        "coalesce(sum(if(user_id IS NULL, 0, n_zero)), 0) AS n_zero",
    ).selectExpr("*", "try_divide(n_cells, double(n_users) * n_items) AS density")


def approx_matrix_shape(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Return the exact rating count and approximate distinct counts of users, items and cells.

    No ids are shuffled. The standard error is ``1.04 / sqrt(2**precision)``, 0.8% by default.
    """
    exprs = {
        "n_users": "user_id",
        "n_items": "item_id",
        "n_cells": "xxhash64(user_id, item_id)",
    }
    sketches = {
        name: distinct_count_sketch(expr, precision) for name, expr in exprs.items()
    }
    return compute_sketches(ratings, n_ratings=ROW_COUNT, **sketches)


def approx_heavy_hitters(ratings: DataFrame, share: float, error: float) -> DataFrame:
    """Find users and items with at least ``share`` of the ratings, using single-pass sketches.

    The error in each ``n_estimate`` is less than ``error * n_total``, so no heavy hitter is missed
    and no id below ``share - 2 * error`` is reported.
    """
    cutoff = share - error
    top_k = int(2 / cutoff) + 1
    n_counters = max(top_k, int(4 / error))
    users, items = (
        frequent_items_sketch(key, top_k, n_counters) for key in ("user_id", "item_id")
    )
    return (
        compute_sketches(ratings, n_total=ROW_COUNT, users=users, items=items)
        .selectExpr(
            "n_total", "stack(2, 'user', users, 'item', items) AS (side, frequent)"
        )
        .selectExpr("side", "inline(frequent) AS (id, n_estimate)", "n_total")
        .filter(F.col("n_estimate") >= cutoff * F.col("n_total"))
    )


def split_by_time(ratings: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split ratings into those before and on or after an ISO date, dropping null timestamps."""
    is_before_cutoff = F.col("rated_at") < F.lit(cutoff).cast("timestamp_ntz")
    return ratings.filter(is_before_cutoff), ratings.filter(~is_before_cutoff)
