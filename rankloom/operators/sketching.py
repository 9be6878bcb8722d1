"""Table-wide sketches, aggregated in two levels so that no task merges every task's sketch."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_MERGE_TASKS = 512


class Sketch(NamedTuple):
    """SQL expressions to build a partial sketch and to merge a column ``{}`` of such sketches."""

    build: str
    merge: str


ROW_COUNT = Sketch("count(*)", "sum({})")


def distinct_count_sketch(expr: str, precision: int) -> Sketch:
    """Return an HLL distinct count with relative standard error ``1.04 / sqrt(2**precision)``."""
    return Sketch(
        f"hll_sketch_agg({expr}, {precision})", "hll_sketch_estimate(hll_union_agg({}))"
    )


def frequent_items_sketch(expr: str, k: int, num_counters: int) -> Sketch:
    """Return a top-k sketch with a count error below ``3.5 / num_counters`` of the row count."""
    return Sketch(
        f"approx_top_k_accumulate({expr}, {num_counters})",
        f"approx_top_k_estimate(approx_top_k_combine({{}}, {num_counters}), {k})",
    )


def quantile_sketch(expr: str, size: int) -> Sketch:
    """Return a KLL quantile sketch with a normalized rank error of at most about ``3 / size``."""
    return Sketch(
        f"kll_sketch_agg_double({expr}, {size})", f"kll_merge_agg_double({{}}, {size})"
    )


def compute_sketches(rows: DataFrame, **sketches: Sketch) -> DataFrame:
    """Return one row with a column per sketch, computed in one pass with bounded state per task."""
    build_exprs = [
        F.expr(sketch.build).alias(name) for name, sketch in sketches.items()
    ]
    grouped = rows.withColumn(
        "_part", F.spark_partition_id() % NUM_MERGE_TASKS
    ).groupBy("_part")
    # Some merges fail on an empty partition, so use one partition and add a row of empty sketches.
    partial_df = (
        grouped.agg(*build_exprs)
        .drop("_part")
        .union(rows.limit(0).agg(*build_exprs))
        .repartition(1)
    )
    return partial_df.agg(
        *(F.expr(s.merge.format(name)).alias(name) for name, s in sketches.items())
    )
