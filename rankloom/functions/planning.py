"""Column expressions that control query optimization without changing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a column to block predicate pushdown, leaving its value unchanged.

    Pushdown duplicates an expensive expression wherever a filter references it, and converts outer
    joins to inner joins.
    """
    return F.explode(F.array(column))
