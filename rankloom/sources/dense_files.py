"""Read and write models as two dense CSV matrices without ids or headers.

In the user file, line ``u`` is the vector of user ``u``. The item file is transposed: it has one
line per factor, and column ``i`` is the vector of item ``i``. Ids are 1-based, and ids without a
vector are zero-filled.

A matrix is either a single file or a directory of part files to be concatenated in name order.
The writers produce directories. User part files end with a newline; item part files end with a
comma or a newline, so multiple tasks can process one long line of the item file in parallel.
"""

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.planning import with_pushdown_barrier
from rankloom.functions.text import (
    is_blank,
    parent_folder,
    parse_decimal,
    parse_decimals,
)
from rankloom.operators.factors import fill_id_gaps, get_max_id, transpose_factors
from rankloom.session import parallelism
from rankloom.sources.lines import (
    locate_lines,
    number_lines,
    split_offsets,
    store_lines,
)
from rankloom.sources.listing import AWKWARD, readable_paths
from rankloom.sources.storage import FileSystem, Scratch, materialize

MIN_PIECE_VALUES = 50_000
MAX_PIECE_VALUES = 5_000_000
# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
MAX_PIECES = 100_000
# Dense file size grows with the largest id, so cap it to stop an outlier from filling the disks.
MAX_DENSE_ID = 10**11
# A file with more lines than this is assumed not to be an item file.
MAX_RANK = 4096


def write_user_factors_csv(
    factors: DataFrame, rank: int, path: str, max_id: int = MAX_DENSE_ID
) -> None:
    """Write the user matrix, skipping ids below 1. Raise if any id exceeds ``max_id``."""
    last_id = _resolve_dense_size(factors, max_id)
    n_partitions = _choose_num_partitions(factors.sparkSession, last_id * rank)
    (
        fill_id_gaps(factors, rank, last_id)
        .repartitionById(
            n_partitions,
            F.expr(f"int((id - 1) * {n_partitions} div {max(last_id, 1)})"),
        )
        .sortWithinPartitions("id")
        .selectExpr("array_join(cast(factors AS array<string>), ',')")
        .write.option("maxRecordsPerFile", 0)
        .text(path)
    )


def write_item_factors_csv(
    factors: DataFrame, rank: int, path: str, max_id: int = MAX_DENSE_ID
) -> None:
    """Write the item matrix, skipping ids below 1. Raise if any id exceeds ``max_id``."""
    last_id = _resolve_dense_size(factors, max_id)
    fragments = transpose_factors(fill_id_gaps(factors, rank, last_id)).selectExpr(
        "factor_no AS line_no",
        "first_id AS first_col",
        "array_join(cast(values AS array<string>), ',') AS piece_text",
        f"first_id + size(values) > {last_id} AS ends_line",
    )
    write_long_lines(fragments, rank, last_id, path)


def write_long_lines(
    fragments: DataFrame, n_lines: int, n_columns: int, path: str
) -> None:
    """Write CSV lines from fragments: ``line_no``, ``first_col``, ``piece_text``, ``ends_line``.

    The text writer supports one record separator per write. Fragments that end a line are written
    with a newline and the rest with a comma, in two writes whose part file numbers interleave.
    """
    spark = fragments.sparkSession
    partitions_per_line = max(
        1, _choose_num_partitions(spark, n_lines * n_columns) // n_lines - 1
    )
    offset_sql = f"if(ends_line, {partitions_per_line}, (first_col - 1) * {partitions_per_line} div {max(n_columns, 1)})"
    partition_id = F.expr(
        f"int((line_no - 1) * {partitions_per_line + 1} + {offset_sql})"
    )

    def build_writer(df: DataFrame):
        partitioned = df.repartitionById(
            n_lines * (partitions_per_line + 1), partition_id
        )
        ordered = partitioned.sortWithinPartitions("first_col").select("piece_text")
        return ordered.write.option("maxRecordsPerFile", 0)

    with Scratch(spark) as scratch:
        materialized = scratch.keep(fragments)
        no_success_marker = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
        }
        build_writer(materialized.filter("NOT ends_line")).options(
            **no_success_marker
        ).text(path, lineSep=",")
        build_writer(materialized.filter("ends_line")).mode("append").text(path)


def read_user_factors_csv(
    spark: SparkSession, path: str, scratch: Scratch | None = None
) -> DataFrame:
    """Read each line as ``id`` and ``factors``. Values that are not valid decimals become null."""
    located_lines = locate_lines(_read_records(spark, path, "\n", scratch))
    numbered = _assign_global_line_numbers(
        located_lines, "factors", parse_decimals, scratch
    )
    return numbered.selectExpr(
        "line_no AS id", "if(is_blank, array(), factors) AS factors"
    )


def read_item_factors_csv(
    spark: SparkSession,
    path: str,
    scratch: Scratch | None = None,
    max_rank: int = MAX_RANK,
) -> DataFrame:
    """Read each column as ``id`` and ``factors``. Missing or malformed values become null.

    Raises ``ValueError`` if the file has more than ``max_rank`` lines.
    """
    return _columns_to_vectors(*read_long_lines(spark, path, scratch, max_rank))


def read_long_lines(
    spark: SparkSession,
    path: str,
    scratch: Scratch | None = None,
    max_lines: int = MAX_RANK,
) -> tuple[DataFrame, int]:
    """Return a short, wide CSV's cells keyed by ``line_no`` and ``col_no``, and its line count.

    Using the comma as the record separator lets Spark split a line across tasks. Only the
    newline positions are collected to the driver.
    """
    records = _read_records(spark, path, ",", scratch).select("_metadata", "value")
    values = records.selectExpr(
        "_metadata", "posexplode(split(value, '\n')) AS (feeds, value)"
    )
    located_values = locate_lines(values, "feeds")
    # The token after a newline starts a line. At the end of a part file that token is empty, so
    # the line starts at the next value. Trailing blank lines are ignored.
    numbered = _assign_global_line_numbers(
        located_values, "cell_value", parse_decimal, scratch
    ).selectExpr(
        "line_no AS value_no",
        "cell_value",
        "feeds > 0 AS opens_line",
        "feeds > 0 AND is_blank AND line_no = file_end AS is_void",
        "feeds > 0 AND line_no > last_filled AS is_trailing",
    )
    line_starts_df = numbered.filter("opens_line AND NOT is_trailing").selectExpr(
        "value_no + int(is_void)"
    )
    line_starts = sorted(
        [1, *(row[0] for row in line_starts_df.limit(max_lines).collect())]
    )
    if len(line_starts) > max_lines:
        raise ValueError(f"{path} has more than {max_lines} lines; is it a user file?")
    cells = (
        numbered.filter("NOT (is_void OR is_trailing)")
        .withColumn(
            "starts",
            F.filter(F.lit(line_starts), lambda start: start <= F.col("value_no")),
        )
        .selectExpr(
            "bigint(size(starts)) AS line_no",
            "value_no - array_max(starts) + 1 AS col_no",
            "cell_value",
        )
    )
    return cells, len(line_starts)


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse a table of ``line_no`` and ``line_text`` like :func:`read_user_factors_csv`."""
    factors = with_pushdown_barrier(parse_decimals(F.col("line_text")))
    return lines.select(F.col("line_no").alias("id"), factors.alias("factors"))


def parse_item_pieces(fragments: DataFrame, rank: int) -> DataFrame:
    """Parse ``line_no``, ``first_col``, ``piece_text`` rows like :func:`read_item_factors_csv`."""
    values = F.posexplode(parse_decimals(F.col("piece_text"))).alias(
        "place", "cell_value"
    )
    cells = fragments.select("*", values).withColumn(
        "col_no", F.expr("first_col + place")
    )
    return _columns_to_vectors(cells, rank)


def infer_rank(vectors: DataFrame) -> int | None:
    """Return the most common length among non-empty vectors, or ``None`` if there are none."""
    lengths = vectors.selectExpr("size(factors) AS rank").filter("rank > 0")
    most_common = (
        lengths.groupBy("rank").count().orderBy(F.desc("count"), F.desc("rank")).first()
    )
    return None if most_common is None else most_common.rank


def _read_records(
    spark: SparkSession, path: str, end: str, scratch: Scratch | None
) -> DataFrame:
    paths = [path]
    if AWKWARD.search(f"/{posixpath.basename(path)}"):
        roots = [entry.path for entry in FileSystem(spark).glob(path)]
        paths = readable_paths(spark, roots, scratch or Scratch(spark)) or paths
    return spark.read.text(paths, lineSep=end, recursiveFileLookup=paths != [path])


def _assign_global_line_numbers(
    located_lines: DataFrame,
    output_col: str,
    parse: Callable[[Column], Column],
    scratch: Scratch | None,
) -> DataFrame:
    parsed_columns = {
        output_col: parse(F.col("line_text")),
        "is_blank": is_blank(F.col("line_text")),
    }
    materialized = store_lines(
        located_lines,
        lambda df: df.withColumns(parsed_columns).drop("line_text"),
        scratch,
    )
    offsets = split_offsets(materialized, parent_folder(F.col("source_file")))
    return number_lines(materialized, materialize(offsets, scratch))


def _columns_to_vectors(cells: DataFrame, rank: int) -> DataFrame:
    factor_exprs = (
        f"max(if(line_no = {line_no}, cell_value, NULL))"
        for line_no in range(1, rank + 1)
    )
    return cells.groupBy(F.col("col_no").alias("id")).agg(
        F.expr(f"array({', '.join(factor_exprs)}) AS factors")
    )


def _resolve_dense_size(factors: DataFrame, max_id: int) -> int:
    last_id = get_max_id(factors)
    if last_id > max_id:
        raise ValueError(
            f"id {last_id} is too large for a dense file; encode the ids first"
        )
    return last_id


def _choose_num_partitions(spark: SparkSession, n_values: int) -> int:
    target_parallelism = min(parallelism(spark), n_values // MIN_PIECE_VALUES)
    return min(
        max(1, target_parallelism, math.ceil(n_values / MAX_PIECE_VALUES)), MAX_PIECES
    )
