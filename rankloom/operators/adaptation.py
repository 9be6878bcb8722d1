"""Gradient updates of the user vectors, with the item vectors held fixed.

Users are independent, so each task vectorizes the updates across its users. With ``h`` fixed,
an update is an affine map of ``w``. A hot user's history can therefore be split into segments
whose maps are computed in parallel and then applied in order.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.functions.arrays import from_matrix, run_bounds, to_matrix
from rankloom.functions.vectors import constant_vector
from rankloom.operators.joins import repartition_if_needed
from rankloom.operators.ordering import number_rows
from rankloom.operators.updates import UpdateRule
from rankloom.settings import Settings
from rankloom.sources.storage import Scratch

NEW_USER_VALUE = 0.5
MIN_SEGMENT_RATINGS = 256
MAX_SEGMENTS = 1 << 15

STATE_SCHEMA = "id bigint, factors array<double>, n_applied bigint"


def adapt_users(
    ratings: DataFrame,
    users: DataFrame,
    order_by: Sequence[str],
    settings: Settings,
    hot_users: Sequence[int] = (),
    scratch: Scratch | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Apply each user's ratings, sorted by ``order_by``, and return the updated users' state.

    ``ratings`` has ``user_id``, ``rating`` and the item vector ``h``. ``users`` holds the current
    state: ``id``, ``factors`` and ``n_applied``; new users are initialized to ``NEW_USER_VALUE``.
    A user's ``n``-th rating uses step size ``rate * (tau0 + n - 1) ** -beta`` and penalty
    ``reg / n``. ``hot_users`` are split across tasks without changing the result. ``n_rows`` is
    the estimated rating count, used to scale the number of partitions for the remaining users.
    """
    ratings = ratings.withColumnRenamed("user_id", "id")
    is_hot = F.col("id").isin(list(hot_users))

    def join_state(df: DataFrame, state: DataFrame) -> DataFrame:
        initial = F.coalesce("factors", constant_vector(NEW_USER_VALUE, settings.rank))
        return (
            df.join(state, "id", "left")
            .withColumn("factors", initial)
            .fillna(0, "n_applied")
        )

    row_number = F.row_number().over(Window.partitionBy("id").orderBy(*order_by))
    # Repartition both sides, or the join would reuse the existing partitioning of the users.
    join_inputs = (
        repartition_if_needed(df, n_rows, "id")
        for df in (ratings.filter(~is_hot), users)
    )
    non_hot_updates = (
        join_state(*join_inputs)
        .withColumn("n", F.col("n_applied") + row_number)
        .sortWithinPartitions("id", *order_by)
        .selectExpr("id", "0L AS segment", "n", "rating", "h", "factors")
        .mapInArrow(
            lambda batches: _reduce_runs(batches, settings, False), STATE_SCHEMA
        )
    )
    if not hot_users:
        return non_hot_updates

    # Safe to broadcast: one row per hot user, and there are few of those by definition.
    hot_state = F.broadcast(users.filter(is_hot))
    group_expr = (
        f"array_position(array({', '.join(f'{user}L' for user in hot_users)}), id)"
    )
    numbered, sizes = number_rows(
        ratings.filter(is_hot), group_expr, order_by, "pos", scratch
    )
    length = max(
        MIN_SEGMENT_RATINGS, math.ceil(max(sizes.values(), default=0) / MAX_SEGMENTS)
    )
    affine_maps = (
        join_state(numbered, hot_state)
        .selectExpr(
            "id",
            f"pos div {length} AS segment",
            "n_applied + pos + 1 AS n",
            "rating",
            "h",
        )
        .repartition("id", "segment")
        .sortWithinPartitions("id", "n")
        .mapInArrow(lambda batches: _reduce_runs(batches, settings, True), STATE_SCHEMA)
        .toDF("id", "affine", "n")
    )

    def apply_maps(segments: pa.Table) -> pa.Table:
        segments = segments.sort_by("n")
        rank = settings.rank
        vector = to_matrix(segments["factors"][:1], rank)
        for affine in to_matrix(segments["affine"], rank).reshape(-1, rank + 1, rank):
            vector = affine[0] + vector @ affine[1:]
        last = segments[-1:]
        return pa.table(
            {"id": last["id"], "factors": from_matrix(vector), "n_applied": last["n"]}
        )

    return non_hot_updates.union(
        join_state(affine_maps, hot_state)
        .groupBy("id")
        .applyInArrow(apply_maps, STATE_SCHEMA)
    )


def _reduce_runs(
    batches: Iterator[pa.RecordBatch], settings: Settings, as_affine_maps: bool
) -> Iterator[pa.RecordBatch]:
    """Reduce each run of equal ``id`` and ``segment`` to its final vector or to its affine map.

    A map is stored as ``rank + 1`` vectors: the offset, which starts at the origin and is updated
    with the actual ratings, and the basis vectors, which are updated with ratings of 0.
    """
    rank = settings.rank
    pending_key = pending_row = None
    for batch in batches:
        keys = batch["id"].to_numpy(), batch["segment"].to_numpy()
        bounds = run_bounds(*keys)
        if as_affine_maps:
            state = np.tile(np.eye(rank + 1, rank, -1), (len(bounds) - 1, 1, 1))
        else:
            state = to_matrix(batch["factors"], rank)[bounds[:-1], None]
        if pending_key == (keys[0][0], keys[1][0]):
            state[0] = to_matrix(pending_row["factors"], rank)
        elif pending_row is not None:
            yield pending_row

        _apply_vectorized_steps(state, batch, bounds, settings)
        run_ends = batch.take(bounds[1:] - 1)
        flat = from_matrix(state.reshape(len(state), -1))
        result = pa.record_batch(
            {"id": run_ends["id"], "factors": flat, "n_applied": run_ends["n"]}
        )
        yield result[:-1]
        pending_key = (keys[0][-1], keys[1][-1])
        pending_row = result[-1:]
    if pending_row is not None:
        yield pending_row


def _apply_vectorized_steps(
    state: np.ndarray, batch: pa.RecordBatch, bounds: np.ndarray, settings: Settings
) -> None:
    n = batch["n"].to_numpy()
    ratings = batch["rating"].to_numpy()
    items = to_matrix(batch["h"], settings.rank)[:, None]
    lengths = np.diff(bounds)
    scale = 2 * UpdateRule.at(settings, 0).step_size(n - 1)
    decay = (1 - scale * settings.reg / n)[:, None, None]
    scaled_items = scale[:, None, None] * items
    active_runs = np.arange(len(lengths))
    for step in range(lengths.max()):
        active_runs = active_runs[lengths[active_runs] > step]
        rows = bounds[active_runs] + step
        vectors = state[active_runs]
        errors = -np.vecdot(vectors, items[rows])
        errors[:, 0] += ratings[rows]
        state[active_runs] = (
            decay[rows] * vectors + errors[:, :, None] * scaled_items[rows]
        )
