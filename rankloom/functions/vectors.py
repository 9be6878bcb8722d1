"""Column expressions for factor vectors, which are ``array<double>`` columns passed by name.

Spark interprets ``aggregate`` and ``zip_with`` instead of compiling them, so sums over short
vectors are unrolled to stay within whole-stage code generation.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_UNROLLED_RANK = 64


def is_finite(value: str) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    return F.expr(f"{value} IS NOT NULL AND abs({value}) < double('inf')")


def is_valid_vector(vector: str, rank: int) -> Column:
    """Check that a vector consists of exactly ``rank`` finite numbers. Never returns null."""
    # array_contains returns null when there is no match and the array contains a null.
    return F.expr(f"""coalesce(
            size({vector}) = {rank}
            AND NOT array_contains({vector}, double('nan'))
            AND array_max({vector}) < double('inf')
            AND array_min({vector}) > double('-inf'),
            false)""")


def is_zero(vector: str) -> Column:
    """Check whether all elements of a valid vector are zero."""
    return F.expr(f"array_min({vector}) = 0 AND array_max({vector}) = 0")


def constant_vector(value: float, rank: int) -> Column:
    """Return a vector of length ``rank`` filled with ``value``."""
    return F.array_repeat(F.lit(float(value)), rank)


def vector_literal(values: Iterable[float]) -> str:
    """Build a SQL array literal that can be used in place of a vector column name."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def uniform_vector(rank: int, seed: int, *keys: str) -> Column:
    """Generate independent uniform values in the open interval (0, 1) from the seed and keys alone.

    ``rand()`` depends on the partitioning, so its values could change when a task is retried.
    """
    bits = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}, _place), 12)"
    return F.expr(
        f"transform(sequence(0, {rank - 1}), _place -> ({bits} + 0.5D) / {2**52}D)"
    )


def dot(left: str, right: str, rank: int, start: int = 0) -> Column:
    """Compute the dot product of ``rank`` factors from index ``start``, summed in order.

    Returns null if either vector is null.
    """
    return _sum_of_terms("{a} * {b}", left, right, rank, start)


def squared_distance(left: str, right: str, rank: int) -> Column:
    """Compute the squared Euclidean distance, or null if either vector is null."""
    return _sum_of_terms("({a} - {b}) * ({a} - {b})", left, right, rank)


def explode_factors(df: DataFrame, **vectors: str) -> DataFrame:
    """Explode vectors into one row per factor, with a 1-based index in ``factor_no``.

    Each keyword maps an output column to its source vector column. By default, ``factors`` is
    exploded into ``factor_value``. The new columns take the position of the first vector column.
    """
    vectors = vectors or {"factor_value": "factors"}
    columns = df.columns
    insert_at = min(columns.index(vector) for vector in vectors.values())
    return df.selectExpr(
        "*",
        f"posexplode(arrays_zip({', '.join(vectors.values())})) AS (_place, _values)",
    ).selectExpr(
        *columns[:insert_at],
        "_place + 1 AS factor_no",
        *(f"_values.{vector} AS {name}" for name, vector in vectors.items()),
        *(column for column in columns[insert_at:] if column not in vectors.values()),
    )


def _sum_of_terms(
    template: str, left: str, right: str, rank: int, start: int = 0
) -> Column:
    if rank > MAX_UNROLLED_RANK:
        left, right = (
            f"slice({vector}, {start + 1}, {rank})" for vector in (left, right)
        )
        terms = (
            f"zip_with({left}, {right}, (_a, _b) -> {template.format(a='_a', b='_b')})"
        )
        return F.expr(f"aggregate({terms}, 0D, (_total, _term) -> _total + _term)")
    indices = range(start, start + rank)
    return F.expr(
        " + ".join(
            template.format(a=f"get({left}, {j})", b=f"get({right}, {j})")
            for j in indices
        )
    )
