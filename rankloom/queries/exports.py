"""Export the saved model as dense text matrices for tools that only support that format."""

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions.vectors import explode_factors
from rankloom.plans.interchange import export_factors
from rankloom.queries.dataset import SAVED_RANK, resolve_output_dir
from rankloom.queries.models import DENSE_USER_FACTORS_SQL, TRANSPOSED_ITEM_FACTORS_SQL
from rankloom.sources.dense_files import read_long_lines, read_user_factors_csv
from rankloom.sources.models import read_side


def export_user_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``user_matrix`` with one line per id, and return its values by line and column."""
    vectors = read_user_factors_csv(
        spark, _export_side(spark, data_dir, "user", output_dir)
    )
    return explode_factors(vectors).selectExpr(
        "id AS line_no", "bigint(factor_no) AS col_no", "factor_value AS cell_value"
    )


USER_MATRIX_SQL = f"""SELECT id AS line_no, factor_no::BIGINT AS col_no, factor_value AS cell_value
FROM ({DENSE_USER_FACTORS_SQL})"""


def export_item_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``item_matrix`` with one column per id, and return its values by line and column."""
    cells, _ = read_long_lines(spark, _export_side(spark, data_dir, "item", output_dir))
    return cells


ITEM_MATRIX_SQL = f"""SELECT factor_no::BIGINT AS line_no, item_id AS col_no,
       factor_value AS cell_value
FROM ({TRANSPOSED_ITEM_FACTORS_SQL})"""


def _export_side(
    spark: SparkSession, data_dir: str, side: str, output_dir: str | None
) -> str:
    target_dir = resolve_output_dir(spark, output_dir)
    path = f"{target_dir}/{side}_matrix"
    export_factors(read_side(spark, data_dir, side), side, SAVED_RANK, path, target_dir)
    return path
