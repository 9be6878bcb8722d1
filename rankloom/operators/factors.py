"""Operators on factor tables, which hold an ``id`` and its vector ``factors``.

A *stacked* table holds both user and item factors and has an additional ``side`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.vectors import (
    constant_vector,
    is_valid_vector,
    is_zero,
    squared_distance,
    uniform_vector,
)
from rankloom.operators.ordering import with_previous


def init_factors(
    ids: DataFrame, rank: int, seed: int, existing: DataFrame | None = None
) -> DataFrame:
    """Initialize stacked ids from ``existing``, falling back to uniform random values in (0, 1)."""
    random_vector = uniform_vector(rank, seed, "side", "id")
    if existing is None:
        return ids.withColumn("factors", random_vector)
    joined = ids.join(existing, ["side", "id"], "left")
    return joined.withColumn("factors", F.coalesce("factors", random_vector))


def find_invalid_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Return the rows whose vector is not ``rank`` finite numbers, each with a ``reason``."""
    return vectors.filter(~is_valid_vector("factors", rank)).selectExpr(
        "*", f"if(size(factors) = {rank}, 'not_finite', 'wrong_rank') AS reason"
    )


def get_max_id(factors: DataFrame) -> int:
    """Return the largest positive id in the table, or 0 if there is none."""
    return factors.selectExpr("greatest(max(id), 0L)").first()[0]


def fill_id_gaps(factors: DataFrame, rank: int, max_id: int) -> DataFrame:
    """Return one row per id from 1 to ``max_id``, filling missing ids with a zero vector."""
    all_ids = factors.sparkSession.range(1, max_id + 1)
    return all_ids.join(factors, "id", "left").select(
        "id", F.coalesce("factors", constant_vector(0, rank)).alias("factors")
    )


def sort_factors(factors: DataFrame) -> DataFrame:
    """Sort the table globally by ascending id, using range partitioning."""
    return factors.orderBy("id")


def transpose_factors(factors: DataFrame, chunk_size: int = 4096) -> DataFrame:
    """Transpose the id-by-factor matrix. The ids must be contiguous and start at 1.

    A transposed row has one value per id, so it is split into chunks of at most ``chunk_size``
    values. The output columns are ``factor_no``, ``first_id`` and ``values``.
    """
    return (
        factors.groupBy(
            F.expr(f"(id - 1) div {chunk_size} * {chunk_size} + 1 AS first_id")
        )
        .agg(F.expr("sort_array(collect_list(struct(id, factors))).factors AS vectors"))
        .selectExpr(
            "first_id",
            "posexplode(transform(vectors[0], (_, j) -> transform(vectors, v -> v[j])))",
        )
        .selectExpr("pos + 1 AS factor_no", "first_id", "col AS values")
    )


def upsert_factors(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Update matching ids, insert new ones and keep the rest. Also accepts stacked tables."""
    return updates.unionByName(
        existing.join(updates, _key_columns(existing), "left_anti")
    )


def newest_vectors(versions: DataFrame) -> DataFrame:
    """Return each id's latest vector by ``round_no``, treating null as the oldest.

    Duplicates and row order have no effect, so merging is idempotent. Also accepts stacked tables.
    """
    return (
        versions.groupBy(*_key_columns(versions))
        .agg(F.expr("max(struct(round_no, factors)) AS newest"))
        .select(*_key_columns(versions), "newest.factors", "newest.round_no")
    )


def apply_updates(factors: DataFrame, updates: DataFrame, rank: int) -> DataFrame:
    """Merge an update log into a table, ignoring invalid vectors. Also accepts stacked tables."""
    valid_updates = updates.filter(is_valid_vector("factors", rank))
    return newest_vectors(factors.unionByName(valid_updates, allowMissingColumns=True))


def factor_delta(old: DataFrame, new: DataFrame, rank: int) -> DataFrame:
    """Return one row with the count of shared ids and the squared Frobenius distance over them."""
    joined = old.selectExpr("id", "factors AS old").join(
        new.select("id", "factors"), "id"
    )
    return joined.agg(
        F.count("*").alias("n_ids"),
        F.coalesce(F.sum(squared_distance("factors", "old", rank)), F.lit(0.0)).alias(
            "delta"
        ),
    )


def factor_delta_by_round(saved: DataFrame, updates: DataFrame, rank: int) -> DataFrame:
    """Report replaced and added counts and the delta per side and round. Inputs must be stacked."""
    keys = ["side", "id"]
    valid_updates = (
        updates.filter(is_valid_vector("factors", rank))
        .select(*keys, "round_no", "factors")
        .distinct()
    )
    return (
        with_previous(valid_updates, keys, "round_no", ["factors"])
        .join(saved.selectExpr(*keys, "factors AS saved"), keys, "left")
        .selectExpr(
            "side", "round_no", "factors", "coalesce(previous.factors, saved) AS old"
        )
        .groupBy("side", "round_no")
        .agg(
            F.count("old").alias("n_replaced"),
            F.expr("count_if(old IS NULL) AS n_added"),
            F.coalesce(
                F.sum(squared_distance("factors", "old", rank)), F.lit(0.0)
            ).alias("delta"),
        )
    )


def model_coverage(vectors: DataFrame, counts: DataFrame, rank: int) -> DataFrame:
    """Reconcile unvalidated vectors with rating counts, both stacked, and return problem ids."""
    problem = (
        F.when(F.col("has_row").isNull(), "missing")
        .when(~F.size("factors").eqNullSafe(rank), "wrong_rank")
        .when(~is_valid_vector("factors", rank), "not_finite")
        .when(is_zero("factors"), "zero")
        .when(F.col("n").isNull(), "unrated")
    )
    return (
        _with_counts(vectors, counts)
        .select(
            "side",
            "id",
            problem.alias("problem"),
            F.expr("coalesce(n, 0) AS n_ratings"),
        )
        .filter("problem IS NOT NULL")
    )


def vector_health(vectors: DataFrame, counts: DataFrame, rank: int) -> DataFrame:
    """Count ids and ratings per side by whether their vector is missing, invalid, zero or valid."""
    status = (
        F.when(F.col("has_row").isNull(), "absent")
        .when(~is_valid_vector("factors", rank), "damaged")
        .when(is_zero("factors"), "zero")
        .otherwise("sound")
    )
    return (
        _with_counts(vectors, counts)
        .groupBy("side", status.alias("status"))
        .agg(
            F.count("*").alias("n_ids"),
            F.count("n").alias("n_rated_ids"),
            F.expr("coalesce(sum(n), 0) AS n_ratings"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def _with_counts(vectors: DataFrame, counts: DataFrame) -> DataFrame:
    flagged = vectors.selectExpr("side", "id", "factors", "true AS has_row")
    return flagged.join(counts, ["side", "id"], "full")


def _key_columns(factors: DataFrame) -> list[str]:
    return ["side", "id"] if "side" in factors.columns else ["id"]
