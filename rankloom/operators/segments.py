"""Vector clustering with Lloyd's k-means. Each iteration is a single aggregation to k rows."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rankloom.functions.vectors import squared_distance, vector_literal
from rankloom.session import create_local_df

CENTER_SCHEMA = "segment_no int, n bigint, factors array<double>"


@dataclass(frozen=True)
class Segments:
    """The result of k-means clustering.

    Attributes:
        members: Each vector's ``segment_no`` and ``squared_distance`` to its center.
        centers: Each segment's size and mean vector.
    """

    members: DataFrame
    centers: DataFrame


def segment_vectors(
    vectors: DataFrame,
    rank: int,
    k: int,
    tolerance: float = 0.004,
    max_iterations: int = 200,
) -> Segments:
    """Cluster vectors into ``k`` non-empty segments, or one per distinct vector if there are fewer.

    The initial assignment depends on which leading factors exceed their means, so no random seed
    is needed. Iteration stops when reassigning every vector to its nearest center would reduce the
    sum of squared distances by less than the relative ``tolerance``.
    """
    means = vectors.selectExpr(
        *(f"coalesce(avg(factors[{j}]), 0)" for j in range(rank))
    ).first()
    leading = enumerate(means[: k.bit_length() - 1])
    orthant = (
        " + ".join(f"int(factors[{j}] > {mean!r}D) * {2**j}" for j, mean in leading)
        or "0"
    )
    assignments = vectors.selectExpr(
        "id", "factors", f"{orthant} AS segment", "0D AS gap"
    )
    segments = _summarize_segments(assignments, rank)
    for _ in range(max_iterations if segments else 0):
        extra_centers = _find_candidate_centers(segments)[: k - len(segments)]
        reassigned = _assign_nearest_center(
            vectors, [*(s.center for s in segments), *extra_centers], rank
        )
        new_segments = _summarize_segments(reassigned, rank)
        cost = sum(s.cost for s in segments)
        new_cost = sum(s.gap for s in new_segments)
        if not extra_centers and new_cost >= (1 - tolerance) * cost:
            break
        assignments, segments = reassigned, new_segments

    spark = vectors.sparkSession
    rows = [
        (segment_no, s.n, s.center, s.segment)
        for segment_no, s in enumerate(segments, 1)
    ]
    centers = create_local_df(spark, rows, f"{CENTER_SCHEMA}, segment int")
    joined = assignments.join(
        F.broadcast(centers.withColumnRenamed("factors", "center")), "segment"
    )
    distance = squared_distance("factors", "center", rank).alias("squared_distance")
    return Segments(
        joined.select("id", "segment_no", distance), centers.drop("segment")
    )


def _assign_nearest_center(
    vectors: DataFrame, centers: list[list[float]], rank: int
) -> DataFrame:
    distances = (
        squared_distance("factors", vector_literal(center), rank) for center in centers
    )
    return vectors.select(
        "id", "factors", F.array(*distances).alias("gaps")
    ).selectExpr(
        "id",
        "factors",
        "int(array_position(gaps, array_min(gaps))) segment",
        "array_min(gaps) gap",
    )


def _summarize_segments(assignments: DataFrame, rank: int) -> list[Row]:
    def aggregate_factors(agg_func: str) -> list[str]:
        return [f"{agg_func}(factors[{j}])" for j in range(rank)]

    summaries = assignments.groupBy("segment").agg(
        F.count("*").alias("n"),
        F.expr(f"array({', '.join(aggregate_factors('avg'))}) AS center"),
        F.expr(f"count(*) * ({' + '.join(aggregate_factors('var_pop'))}) AS cost"),
        F.expr("array(min(factors), max(factors)) AS ends"),
        F.sum("gap").alias("gap"),
    )
    return sorted(summaries.collect())


def _find_candidate_centers(segments: list[Row]) -> list[list[float]]:
    """Return an off-center vector from each segment whose vectors differ, highest cost first."""
    return [
        max(
            segment.ends,
            key=lambda vector: np.abs(np.subtract(vector, segment.center)).max(),
        )
        for segment in sorted(segments, key=lambda segment: -segment.cost)
        if segment.ends[0] != segment.ends[1]
    ]
