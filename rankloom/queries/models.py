"""Maintenance queries for the saved model: coverage, updates, reshaping and fold-in."""

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions.vectors import explode_factors, is_valid_vector, is_zero
from rankloom.model import SIDES, stack_sides
from rankloom.operators import factors, least_squares, product, segments
from rankloom.operators.matrix import id_counts
from rankloom.plans import publishing
from rankloom.queries.dataset import (
    DOT_SQL,
    FACTOR_NO_SQL,
    MODEL_SQL,
    REG_PARAM,
    SAVED_RANK,
    VALID_RATINGS_SQL,
    factor_rows,
    resolve_output_dir,
    ratings,
    load_saved_model,
    load_saved_factors,
    valid_vector_sql,
    stacked_sql,
)
from rankloom.session import run_concurrently
from rankloom.settings import Settings
from rankloom.sources.models import ModelStore, read_side, read_stacked, save_model
from rankloom.sources.tables import write_table

VERSIONS_SQL = f"""saved AS (
    SELECT * FROM ({stacked_sql("factors")}) WHERE {valid_vector_sql("factors", SAVED_RANK)}
), updates AS (
    SELECT DISTINCT * FROM ({stacked_sql("updates")}) WHERE {valid_vector_sql("factors", SAVED_RANK)}
), versions AS (
    SELECT * FROM updates UNION ALL BY NAME SELECT * FROM saved
), merged AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY round_no DESC NULLS LAST) = 1
)"""

SQUARED_DELTA_SQL = (
    "list_sum(list_transform(factors, lambda x, j: (x - earlier[j]) ** 2))"
)


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random initial vectors for training with the default settings."""
    ids = id_counts(ratings(spark, data_dir)).drop("n")
    settings = Settings()
    return explode_factors(factors.init_factors(ids, settings.rank, settings.seed))


def upsert_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the saved model, upsert the updates into it, and return the published factors.

    Invalid vectors from either source are written to the ``quarantine`` table.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    updates = read_stacked(spark, data_dir, "updates")
    all_vectors = updates.unionByName(
        read_stacked(spark, data_dir), allowMissingColumns=True
    )
    store = ModelStore(spark, f"{target_dir}/model")
    run_concurrently(
        spark,
        lambda: store.publish(load_saved_model(spark, data_dir)),
        lambda: write_table(
            factors.find_invalid_vectors(all_vectors, SAVED_RANK),
            target_dir,
            "quarantine",
        ),
    )
    return factor_rows(publishing.merge_updates(store, updates))


UPSERTED_FACTORS_SQL = f"""WITH {VERSIONS_SQL}
SELECT side, id, {FACTOR_NO_SQL}, unnest(factors) AS factor_value, round_no FROM merged"""


def factor_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared distance between the saved vectors and their latest updates, per side."""

    def compute_side_delta(side: str) -> DataFrame:
        updates = read_side(spark, data_dir, side, "updates")
        latest_updates = factors.newest_vectors(
            updates.filter(is_valid_vector("factors", SAVED_RANK))
        )
        return factors.factor_delta(
            load_saved_factors(spark, data_dir, side), latest_updates, SAVED_RANK
        )

    return stack_sides(*map(compute_side_delta, SIDES))


FACTOR_DELTA_SQL = f"""WITH {VERSIONS_SQL}, compared AS (
    SELECT side, {SQUARED_DELTA_SQL} AS moved
    FROM merged JOIN (SELECT side, id, factors AS earlier FROM saved) USING (side, id)
    WHERE round_no IS NOT NULL
)
SELECT side, count(moved) AS n_ids, coalesce(sum(moved), 0) AS delta
FROM (VALUES ('user'), ('item')) sides(side) LEFT JOIN compared USING (side) GROUP BY side"""


def factor_delta_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the updates in order and compute the factor delta per side and ``round_no``."""
    model = load_saved_model(spark, data_dir)
    updates = read_stacked(spark, data_dir, "updates")
    return factors.factor_delta_by_round(model.stacked(), updates, SAVED_RANK)


FACTOR_DELTA_BY_ROUND_SQL = f"""WITH {VERSIONS_SQL}, replayed AS (
    SELECT *, lag(factors) OVER (PARTITION BY side, id ORDER BY round_no NULLS FIRST) AS earlier
    FROM versions
)
SELECT side, round_no, count(earlier) AS n_replaced, count(*) - count(earlier) AS n_added,
       coalesce(sum({SQUARED_DELTA_SQL}), 0) AS delta
FROM replayed WHERE round_no IS NOT NULL GROUP BY side, round_no"""


def promote_updated_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved model with and without its updates, and publish the better one."""
    return publishing.promote_if_better(
        ratings(spark, data_dir),
        load_saved_model(spark, data_dir),
        read_stacked(spark, data_dir, "updates"),
        ModelStore(spark, f"{resolve_output_dir(spark, output_dir)}/model"),
    )


def _score_sql(model_name: str, factors_table: str) -> str:
    return f"""
    SELECT '{model_name}' AS model_name,
           (SELECT count(*) FROM {factors_table} WHERE side = 'user') AS n_users,
           (SELECT count(*) FROM {factors_table} WHERE side = 'item') AS n_items,
           count(*) FILTER (w IS NULL OR h IS NULL) AS n_unknown,
           avg((rating - coalesce({DOT_SQL}, 0)) ** 2) AS mse
    FROM used
    LEFT JOIN (SELECT id user_id, factors w FROM {factors_table} WHERE side = 'user') USING (user_id)
    LEFT JOIN (SELECT id item_id, factors h FROM {factors_table} WHERE side = 'item') USING (item_id)"""


MODEL_PROMOTION_SQL = f"""WITH {VALID_RATINGS_SQL}, {VERSIONS_SQL}
SELECT *, row_number() OVER (ORDER BY mse, model_name) = 1 AS published
FROM ({_score_sql("saved", "saved")} UNION ALL {_score_sql("updated", "merged")})"""


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that have ratings but no usable vector, or a vector but no ratings."""
    counts = id_counts(ratings(spark, data_dir))
    return factors.model_coverage(read_stacked(spark, data_dir), counts, SAVED_RANK)


MODEL_COVERAGE_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT side, id,
       CASE WHEN has_row IS NULL THEN 'missing'
            WHEN len(factors) IS DISTINCT FROM {SAVED_RANK} THEN 'wrong_rank'
            WHEN NOT {valid_vector_sql("factors", SAVED_RANK)} THEN 'not_finite'
            WHEN list_min(factors) = 0 AND list_max(factors) = 0 THEN 'zero'
            WHEN n IS NULL THEN 'unrated' END AS problem,
       coalesce(n, 0) AS n_ratings
FROM (SELECT *, true AS has_row FROM ({stacked_sql("factors")})) FULL JOIN counts USING (side, id)
WHERE problem IS NOT NULL"""


def model_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction matrix's singular values, which show the model's effective rank."""
    return product.singular_values(load_saved_model(spark, data_dir))


def fold_in_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vectors for rated ids missing from the saved model, without retraining it."""
    model = load_saved_model(spark, data_dir)
    return explode_factors(
        least_squares.fold_in(ratings(spark, data_dir), model, REG_PARAM)
    )


def compress_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a rank-5 approximation of the saved model to reduce serving cost."""
    compressed_model = product.compress(load_saved_model(spark, data_dir), 5)
    return factor_rows(
        save_model(compressed_model, resolve_output_dir(spark, output_dir))
    )


def segment_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users with non-zero vectors into eight segments and write the centroids."""
    nonzero_vectors = load_saved_factors(spark, data_dir, "user").filter(
        ~is_zero("factors")
    )
    clusters = segments.segment_vectors(nonzero_vectors, SAVED_RANK, 8)
    write_table(
        clusters.centers.coalesce(1),
        resolve_output_dir(spark, output_dir),
        "segment_centers",
    )
    return clusters.members.withColumnRenamed("id", "user_id")


def fill_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user factors as a dense matrix ordered by id from 1, zero-filling missing ids."""
    return explode_factors(
        factors.sort_factors(_load_dense_factors(spark, data_dir, "user"))
    )


DENSE_USER_FACTORS_SQL = f"""WITH {MODEL_SQL}, every_id AS (
    SELECT unnest(range(1, max(user_id) + 1)) AS user_id FROM users
)
SELECT user_id AS id, factor_no, coalesce(w[factor_no], 0) AS factor_value
FROM (SELECT *, {FACTOR_NO_SQL} FROM every_id LEFT JOIN users USING (user_id))"""


def transpose_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the dense item matrix to factors by items and return one row per value."""
    return (
        factors.transpose_factors(_load_dense_factors(spark, data_dir, "item"))
        .selectExpr(
            "factor_no", "first_id", "posexplode(values) AS (place, factor_value)"
        )
        .selectExpr("factor_no", "first_id + place AS item_id", "factor_value")
    )


TRANSPOSED_ITEM_FACTORS_SQL = f"""WITH {MODEL_SQL}, every_id AS (
    SELECT unnest(range(1, max(item_id) + 1)) AS item_id FROM items
)
SELECT factor_no, item_id, coalesce(h[factor_no], 0) AS factor_value
FROM (SELECT *, {FACTOR_NO_SQL} FROM every_id LEFT JOIN items USING (item_id))"""


def _load_dense_factors(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    vectors = load_saved_factors(spark, data_dir, side)
    return factors.fill_id_gaps(vectors, SAVED_RANK, factors.get_max_id(vectors))
