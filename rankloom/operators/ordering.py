"""``row_number`` and ``lag`` for groups that are too large for one task."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.sources.storage import Scratch, materialize

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
ROW_BITS = 33
# A lag window spans at most 2**LAG_SPAN_BITS consecutive values of the ordering column.
LAG_SPAN_BITS = 14


def number_rows(
    df: DataFrame,
    group_expr: str,
    order_cols: Sequence[str],
    output_col: str,
    scratch: Scratch | None = None,
    n_partitions: int | None = None,
) -> tuple[DataFrame, Counter]:
    """Add a zero-based row number within each group, and return the rows and the group sizes.

    ``group_expr`` is a SQL expression that yields small non-negative integers. Rows are
    range-partitioned, sorted and materialized; only one count per partition and group is
    collected. If ``n_partitions`` is omitted, the session determines the partition count.
    """
    range_args = (
        ("_group", *order_cols)
        if n_partitions is None
        else (n_partitions, "_group", *order_cols)
    )
    sorted_df = materialize(
        df.selectExpr("*", f"int({group_expr}) AS _group")
        .repartitionByRange(*range_args)
        .sortWithinPartitions("_group", *order_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            f"monotonically_increasing_id() % {1 << ROW_BITS} AS _row",
        ),
        scratch,
    )
    part_sizes, group_sizes = Counter(), Counter()
    for part_id, group_id, size in (
        sorted_df.groupBy("_part", "_group").count().collect()
    ):
        part_sizes[part_id] += size
        group_sizes[group_id] += size
    row_number = f"{offsets_literal(part_sizes)}[_part] + _row - {offsets_literal(group_sizes)}[_group]"
    return (
        sorted_df.selectExpr(*df.columns, f"{row_number} AS {output_col}"),
        group_sizes,
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the key's preceding row (null if none).

    ``order_col`` must be an integer column that is unique within each key. Each window covers one
    bucket of its values, and a bucket's first row uses the last row of the preceding bucket.
    """
    bucketed = df.withColumn("_span", F.shiftright(order_col, LAG_SPAN_BITS))
    value_struct = F.struct(*value_cols)
    boundary_values = (
        bucketed.groupBy(*keys, "_span")
        .agg(F.max_by(value_struct, order_col).alias("_handover"))
        .withColumn(
            "_span", F.lead("_span").over(Window.partitionBy(*keys).orderBy("_span"))
        )
        .filter("_span IS NOT NULL")
    )
    lag_in_bucket = F.lag(value_struct).over(
        Window.partitionBy(*keys, "_span").orderBy(order_col)
    )
    return (
        bucketed.withColumn("previous", lag_in_bucket)
        .join(boundary_values, [*keys, "_span"], "left")
        .select(*df.columns, F.coalesce("previous", "_handover").alias("previous"))
    )


def offsets_literal(sizes: Counter) -> str:
    """Return a constant SQL array of the exclusive prefix sums of ``sizes``."""
    offsets = accumulate(
        (sizes[index] for index in range(max(sizes, default=0) + 1)), initial=0
    )
    return f"cast(split('{','.join(map(str, offsets))}', ',') AS array<bigint>)"
