"""Schemas and I/O for a dataset's Parquet tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": (
        "user_id bigint, item_id bigint, rating double,"
        " rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "rating_lines": "file_name string, line_no bigint, line_text string",
    "item_files": "file_path string, file_text string",
    "user_factors": "user_id bigint, factors array<double>",
    "item_factors": "item_id bigint, factors array<double>",
    "user_updates": "user_id bigint, round_no bigint, factors array<double>",
    "item_updates": "item_id bigint, round_no bigint, factors array<double>",
    "w_lines": "line_no bigint, line_text string",
    "h_pieces": "line_no bigint, first_col bigint, piece_text string",
    "score_requests": (
        "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp_ntz"
    ),
    "epoch_log": "run_id bigint, epoch_no bigint, loss double, delta_w double, delta_h double",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a dataset folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write a new table and read it back. Fails if the table already exists."""
    path = table_path(folder, name)
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
