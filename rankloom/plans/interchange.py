"""Import and export user or item factors as dense text matrices for use with other tools."""

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions.vectors import is_valid_vector, is_zero
from rankloom.operators.factors import find_invalid_vectors
from rankloom.session import run_concurrently
from rankloom.sources import dense_files
from rankloom.sources.storage import Scratch
from rankloom.sources.tables import write_table

READERS = {
    "user": dense_files.read_user_factors_csv,
    "item": dense_files.read_item_factors_csv,
}
WRITERS = {
    "user": dense_files.write_user_factors_csv,
    "item": dense_files.write_item_factors_csv,
}


def import_factors(
    spark: SparkSession, side: str, path: str, output_dir: str, rank: int | None = None
) -> DataFrame:
    """Load a dense file into the ``<side>_factors`` table and return that table.

    ``is_gap`` flags zero vectors. Invalid vectors go to ``<side>_quarantine`` without shifting
    other ids. ``rank`` defaults to the most common vector length.
    """
    with Scratch(spark) as scratch:
        vectors = READERS[side](spark, path, scratch).withColumnRenamed(
            "id", f"{side}_id"
        )
        rank = rank or dense_files.infer_rank(vectors) or 1
        valid_df = vectors.filter(is_valid_vector("factors", rank)).withColumn(
            "is_gap", is_zero("factors")
        )
        factors_df, _ = run_concurrently(
            spark,
            lambda: write_table(valid_df, output_dir, f"{side}_factors"),
            lambda: write_table(
                find_invalid_vectors(vectors, rank), output_dir, f"{side}_quarantine"
            ),
        )
    return factors_df


def export_factors(
    vectors: DataFrame, side: str, rank: int, path: str, report_dir: str
) -> None:
    """Validate a raw factor table and write it as a dense file.

    Invalid vectors and ids below 1 cannot be exported. They are written to the
    ``<side>_left_out`` table with a ``reason``.
    """
    valid_df = vectors.filter(is_valid_vector("factors", rank))
    rejected_df = find_invalid_vectors(vectors, rank).unionByName(
        valid_df.filter("id < 1").selectExpr("*", "'id_below_1' AS reason")
    )
    run_concurrently(
        vectors.sparkSession,
        lambda: WRITERS[side](valid_df, rank, path),
        lambda: write_table(rejected_df, report_dir, f"{side}_left_out"),
    )
