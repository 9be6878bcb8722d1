"""Shared Spark helpers and SQL fragments for the dataset's ratings and saved model."""

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions.vectors import explode_factors, is_valid_vector
from rankloom.model import SIDES, Model
from rankloom.operators.matrix import valid_ratings
from rankloom.sources.models import load_model, read_side
from rankloom.sources.storage import new_output_path
from rankloom.sources.tables import read_table

# The ranks of the dataset's two models: the factor tables and the dense files.
SAVED_RANK = 8
DENSE_RANK = 6
REG_PARAM = 0.1
HOLDOUT_START_DATE = "2024-10-01"


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's ratings that have non-null ids and a finite value."""
    return valid_ratings(read_table(spark, data_dir, "ratings"))


def load_saved_model(spark: SparkSession, data_dir: str) -> Model:
    """Load a model from the valid vectors in the dataset's factor tables."""
    return load_model(spark, data_dir, SAVED_RANK)


def load_saved_factors(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    """Load the valid vectors from the dataset's user or item factor table."""
    return read_side(spark, data_dir, side).filter(
        is_valid_vector("factors", SAVED_RANK)
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new directory on shared storage."""
    return output_dir or new_output_path(spark, "output")


def factor_rows(model: Model) -> DataFrame:
    """Explode a model into rows of ``side``, ``id``, ``factor_no`` and ``factor_value``."""
    return explode_factors(model.stacked())


def valid_vector_sql(vector_expr: str, rank: int) -> str:
    """Return a SQL predicate checking that a list contains exactly ``rank`` finite numbers."""
    finite_count_expr = f"len(list_filter({vector_expr}, lambda x: isfinite(x)))"
    return (
        f"coalesce(len({vector_expr}) = {rank} AND {finite_count_expr} = {rank}, false)"
    )


def stacked_sql(table_suffix: str) -> str:
    """Return SQL that unions the user and item ``factors`` or ``updates`` tables."""
    return " UNION ALL ".join(
        f"SELECT '{side}' AS side, {side}_id AS id, * EXCLUDE ({side}_id) FROM {side}_{table_suffix}"
        for side in SIDES
    )


VALID_RATINGS_SQL = """used AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
), counts AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n FROM used GROUP BY ALL
    UNION ALL SELECT 'item', item_id, count(*) FROM used GROUP BY ALL
)"""

MODEL_SQL = f"""users AS (
    SELECT user_id, factors AS w FROM user_factors WHERE {valid_vector_sql("factors", SAVED_RANK)}
), items AS (
    SELECT item_id, factors AS h FROM item_factors WHERE {valid_vector_sql("factors", SAVED_RANK)}
)"""

DOT_SQL = " + ".join(f"w[{j}] * h[{j}]" for j in range(1, SAVED_RANK + 1))
FACTOR_NO_SQL = f"unnest(range(1, {SAVED_RANK + 1}))::INT AS factor_no"

SCORED_SQL = f"""{VALID_RATINGS_SQL}, {MODEL_SQL}, scored AS (
    SELECT *, w IS NOT NULL AND h IS NOT NULL AS is_known,
           coalesce({DOT_SQL}, 0) AS prediction, rating - prediction AS residual
    FROM used LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
), known AS (
    SELECT * FROM scored WHERE is_known
)"""
