"""Recommendation, nearest-neighbor and matrix reconstruction queries for the saved model."""

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import product, ranking, search
from rankloom.queries.dataset import (
    SAVED_RANK,
    ratings,
    load_saved_model,
    load_saved_factors,
)
from rankloom.sources.tables import read_table

# Target recall for approximate search on its sample queries, with a safety margin above 90%.
TARGET_RECALL = 0.97


def top_items_per_user(
    spark: SparkSession, data_dir: str, recall: float = 1.0
) -> DataFrame:
    """Return the top 10 items per user, excluding pairs with any row in the raw ``ratings``."""
    seen = read_table(spark, data_dir, "ratings")
    return search.top_items_per_user(
        load_saved_model(spark, data_dir), 10, seen, recall
    )


def approx_top_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`top_items_per_user` at lower cost; a few true top items may be missed."""
    return top_items_per_user(spark, data_dir, TARGET_RECALL)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbors by cosine similarity."""
    neighbors = search.most_similar(
        load_saved_factors(spark, data_dir, "item"), SAVED_RANK, 10
    )
    return neighbors.toDF("item_id", "place", "other_item_id", "cosine")


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 5 approximate nearest neighbors; a few true neighbors may be missed."""
    neighbors = search.most_similar(
        load_saved_factors(spark, data_dir, "user"), SAVED_RANK, 5, TARGET_RECALL
    )
    return neighbors.toDF("user_id", "place", "other_user_id", "cosine")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate top-10 recommendations as of July 2024 against items later rated 4 or higher."""
    model = load_saved_model(spark, data_dir)
    return ranking.ranking_quality(ratings(spark, data_dir), model, cutoff="2024-07-01")


def reconstruct_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's predictions over all items: range, mean and count outside [1, 5]."""
    return product.summarize_rows(load_saved_model(spark, data_dir), low=1.0, high=5.0)
