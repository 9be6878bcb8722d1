"""Ranking metrics for a model's top-k recommendations, evaluated on a temporal split."""

import math
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.model import Model
from rankloom.operators.scoring import known_ratings
from rankloom.operators.search import top_items_per_user
from rankloom.sources.storage import Scratch


def ranking_quality(
    ratings: DataFrame,
    model: Model,
    cutoff: str,
    k: int = 10,
    relevance_threshold: float = 4.0,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return one row of mean precision, recall and NDCG at ``k`` for users with a relevant item.

    Items that a user rated before the ``cutoff`` date count as seen and are not recommended. Any
    other item that the user rated at least ``relevance_threshold`` is relevant.
    """
    scratch = scratch or Scratch(ratings.sparkSession)
    interactions = scratch.keep(
        known_ratings(ratings.filter("rated_at IS NOT NULL"), model)
        .withColumn("seen", F.col("rated_at") < F.lit(cutoff).cast("timestamp_ntz"))
        .filter(F.col("seen") | (F.col("rating") >= relevance_threshold))
        .groupBy("user_id", "item_id")
        .agg(F.bool_or("seen").alias("seen"))
    )
    relevant = interactions.filter("NOT seen")
    relevant_counts = relevant.groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("n_relevant")
    )
    users = scratch.keep(model.users.join(relevant_counts, "id"))

    hits = (
        top_items_per_user(
            replace(model, users=users), k, interactions.filter("seen"), scratch=scratch
        )
        .join(relevant, ["user_id", "item_id"], "left_semi")
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.count("*").alias("hits"), F.expr("sum(1 / log2(place + 1)) AS gain"))
    )
    ideal_dcg = list(
        accumulate(1 / math.log2(position + 1) for position in range(1, k + 1))
    )
    return (
        users.join(hits, "id", "left")
        .fillna(0, ["hits", "gain"])
        .withColumn(
            "ideal", F.get(F.lit(ideal_dcg), F.expr(f"int(least(n_relevant, {k})) - 1"))
        )
        .selectExpr(
            "count(*) AS n_users",
            "coalesce(sum(hits), 0) AS n_hits",
            f"avg(hits / {k}) AS precision_at_{k}",
            f"avg(hits / n_relevant) AS recall_at_{k}",
            f"avg(gain / ideal) AS ndcg_at_{k}",
        )
    )
