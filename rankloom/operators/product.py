"""The full product of the factor matrices: a prediction for every user-item pair, observed or not.

It has ``n_users * n_items`` cells, so only :func:`reconstruct` outputs them all. Summaries
aggregate each block within its task, and singular values are computed without forming the product.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.arrays import from_matrix, to_matrix
from rankloom.functions.vectors import dot, vector_literal
from rankloom.model import Model
from rankloom.operators.shards import Batches, map_against_shards
from rankloom.session import run_concurrently, parallelism, create_local_df

# Every user is replicated to every shard, so shards are as large as a task can comfortably hold.
SHARD_ITEMS = 1 << 20
SHARD_BYTES = 48 << 20
# Users and items per matrix multiplication, sized to fit the CPU cache. The item count must also
# fit in the uint8 used to count cells.
BLOCK_USERS = 512
BLOCK_ITEMS = 128
# Summaries bound predictions for this many users at a time, computing only the inconclusive ones.
SCAN_USERS = 5000
# Bounding boxes are padded by this fraction of their largest value, well above any rounding error.
BOX_TOLERANCE = 1e-9


def reconstruct(model: Model) -> DataFrame:
    """Return ``user_id``, ``item_id`` and ``prediction`` for every cell of the matrix.

    Filter the model's tables first if only some users or items are needed.
    """

    def predict_shard(ids: np.ndarray, items: np.ndarray, batches: Batches) -> Batches:
        for users in _slice_batches(batches, BLOCK_USERS):
            vectors = to_matrix(users["factors"], items.shape[1])
            for start in range(0, len(ids), BLOCK_ITEMS):
                block = slice(start, start + BLOCK_ITEMS)
                yield pa.record_batch(
                    {
                        "user_id": users["id"].to_numpy().repeat(len(ids[block])),
                        "item_id": np.tile(ids[block], len(users)),
                        "prediction": (vectors @ items[block].T).ravel(),
                    }
                )

    return _map_blocks(
        model, predict_shard, "user_id bigint, item_id bigint, prediction double"
    )


def summarize_rows(model: Model, low: float, high: float) -> DataFrame:
    """Summarize each user's predictions: count, min, max, mean and count outside [low, high]."""

    def summarize_shard(
        ids: np.ndarray, items: np.ndarray, batches: Batches
    ) -> Batches:
        boxes, item_sum = None, items.sum(axis=0)
        for users in _slice_batches(batches, SCAN_USERS):
            vectors = to_matrix(users["factors"], items.shape[1])
            with np.errstate(all="ignore"):
                boxes = boxes or _BoundingBoxes(items, vectors)
                mins, maxs, n_outside = boxes.scan(vectors, low, high)
            yield pa.record_batch(
                {
                    "user_id": users["id"],
                    "n": np.full(len(users), len(ids)),
                    "least": mins + 0.0,
                    "most": maxs + 0.0,
                    "total": vectors @ item_sum,
                    "outside": n_outside,
                }
            )

    schema = "user_id bigint, n bigint, least double, most double, total double, outside bigint"
    return (
        _map_blocks(model, summarize_shard, schema)
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n_cells"),
            F.min("least").alias("min_prediction"),
            F.max("most").alias("max_prediction"),
            F.expr("sum(total) / sum(n) AS mean_prediction"),
            F.sum("outside").alias("n_outside"),
        )
    )


def singular_values(model: Model) -> DataFrame:
    """Return the product's singular values by ``place``, with the cumulative share of squares.

    With ``W = Q R`` and ``H = P S``, the product has the singular values of the small matrix
    ``R S'``. Unlike Gram matrices, the triangular factors keep small values accurate.
    """
    spark, rank = model.users.sparkSession, model.rank
    sigma, _, _ = _decompose(model)
    energy = np.cumsum(sigma**2)
    shares = (energy / energy[-1]).tolist() if energy[-1] else [None] * rank
    return create_local_df(
        spark,
        zip(range(1, rank + 1), sigma.tolist(), shares),
        "place int, singular_value double, energy_share double",
    )


def compress(model: Model, rank: int) -> Model:
    """Return the best lower-rank approximation of the model by truncated SVD, without retraining.

    Factor ``k`` is the product's ``k``-th pair of singular vectors, scaled by the square root of
    the singular value. Its sign makes the largest-magnitude item value positive, with ties broken
    by the smaller id. New vectors are linear projections of the old ones, so no shuffle is needed.
    """
    if not 1 <= rank <= model.rank:
        raise ValueError(f"rank must be from 1 to {model.rank}, not {rank}")
    sigma, *bases = _decompose(model)
    scale = np.divide(1, np.sqrt(sigma), out=np.zeros_like(sigma), where=sigma > 0)
    user_proj, item_proj = ((basis * scale)[:, :rank] for basis in bases)

    def project(vectors: DataFrame, basis: np.ndarray) -> DataFrame:
        factors = (
            dot("factors", vector_literal(axis), model.rank) + 0.0 for axis in basis.T
        )
        return vectors.select("id", F.array(*factors).alias("factors"))

    exprs = (
        f"min(struct(-abs(factors[{j}]), id, factors[{j}] AS peak)).peak"
        for j in range(rank)
    )
    peaks = project(model.items, item_proj).selectExpr(*exprs).first()
    signs = [-1 if peak and peak < 0 else 1 for peak in peaks]
    users = project(model.users, user_proj * signs)
    items = project(model.items, item_proj * signs)
    return Model(users, items, rank)


def _decompose(model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the product's singular values and the user and item projection matrices.

    Each matrix maps its side's factors to the singular vectors scaled by the singular values.
    """
    spark, rank = model.users.sparkSession, model.rank
    user_r, item_r = run_concurrently(
        spark,
        lambda: _tall_skinny_qr_r(model.users, rank),
        lambda: _tall_skinny_qr_r(model.items, rank),
    )
    u, sigma, vt = np.linalg.svd(user_r @ item_r.T)
    tolerance = (
        16
        * rank
        * np.finfo(float).eps
        * np.linalg.norm(user_r)
        * np.linalg.norm(item_r)
    )
    sigma[sigma <= tolerance] = 0
    return sigma, item_r.T @ vt.T, user_r.T @ u


class _BoundingBoxes:
    """Blocks of nearby items in a shard, each with a bounding box along the principal axes.

    A box bounds a user's predictions for its block. Predictions are computed only if they could
    straddle a limit of the rating scale or extend the running min or max, so results stay exact.
    """

    def __init__(self, items: np.ndarray, sample_users: np.ndarray):
        centered = items - items.mean(axis=0)
        centered = np.nan_to_num(centered / abs(centered).max())
        self._axes = np.linalg.eigh(centered.T @ centered).eigenvectors
        rotated = items @ self._axes
        weights = abs(sample_users @ self._axes).mean(axis=0)
        stack, leaves = [np.arange(len(items))], []
        while stack:
            rows = stack.pop()
            if len(rows) <= BLOCK_ITEMS:
                leaves.append(rows)
                continue
            split_axis = (
                rotated[rows[:: len(rows) // BLOCK_ITEMS]].std(axis=0) * weights
            ).argmax()
            split_idx = math.ceil(len(rows) / (2 * BLOCK_ITEMS)) * BLOCK_ITEMS
            stack += np.split(
                rows[rotated[rows, split_axis].argpartition(split_idx)], [split_idx]
            )
        # Scan the outermost blocks first, as they are likely to contain the min and max.
        leaves.sort(key=lambda rows: -np.square(centered[rows]).sum(axis=1).max())
        self._blocks = []
        for rows in leaves:
            padding = BOX_TOLERANCE * abs(items[rows]).max()
            lower = rotated[rows].min(axis=0) - padding
            upper = rotated[rows].max(axis=0) + padding
            self._blocks.append(
                (items[rows], np.array([[*lower, *upper], [*upper, *lower]]))
            )

    def scan(
        self, users: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, ...]:
        """Return each user's min and max prediction and the count outside [low, high]."""
        # Avoid counting a prediction as both too low and too high when low > high.
        high = max(high, np.nextafter(low, -np.inf))
        rotated = self._axes.T @ users.T
        by_sign = np.vstack([np.maximum(rotated, 0), np.minimum(rotated, 0)])
        mins = np.full(len(users), np.inf)
        maxs = np.full(len(users), -np.inf)
        n_outside = np.zeros(len(users), np.int64)
        for items, corners in self._blocks:
            lower_bound, upper_bound = corners @ by_sign
            rows = np.flatnonzero(~((lower_bound >= mins) & (upper_bound <= maxs)))
            for chunk, preds in _cells(items, users, rows):
                mins[chunk] = np.minimum(mins[chunk], preds.min(axis=0))
                maxs[chunk] = np.maximum(maxs[chunk], preds.max(axis=0))
            for op, limit, all_outside, none_outside in (
                (np.less, low, upper_bound < low, lower_bound >= low),
                (np.greater, high, lower_bound > high, upper_bound <= high),
            ):
                n_outside += all_outside * len(items)
                rows = np.flatnonzero(~(all_outside | none_outside))
                for chunk, preds in _cells(items, users, rows):
                    n_outside[chunk] += (
                        op(preds, limit).view(np.uint8).sum(axis=0, dtype=np.uint8)
                    )
        return mins, maxs, n_outside


def _cells(items: np.ndarray, users: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
    """Yield chunks of the user indexes in ``rows``, each with its item-by-user predictions."""
    for start in range(0, len(rows), BLOCK_USERS):
        chunk = rows[start : start + BLOCK_USERS]
        yield chunk, items @ np.ascontiguousarray(users.take(chunk, 0).T)


def _slice_batches(batches: Batches, size: int) -> Batches:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _map_blocks(
    model: Model,
    func: Callable[[np.ndarray, np.ndarray, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func(item_ids, item_vectors, users)``, covering each user-item pair exactly once."""
    spark = model.users.sparkSession
    n_users, n_items = run_concurrently(spark, model.users.count, model.items.count)
    n_shards = max(
        1, math.ceil(n_items / min(SHARD_ITEMS, SHARD_BYTES / (8 * model.rank)))
    )
    users = model.users.selectExpr(
        "id", "factors", f"explode(sequence(0, {n_shards - 1})) shard"
    )
    shards = model.items.selectExpr(
        "id", "factors", f"int(pmod(xxhash64(id), {n_shards})) shard"
    )
    users_per_shard = dict.fromkeys(range(n_shards), n_users)
    return map_against_shards(users, shards, users_per_shard, model.rank, func, schema)


def _tall_skinny_qr_r(factors: DataFrame, rank: int) -> np.ndarray:
    """Compute the ``R`` factor of a tall-skinny QR decomposition by two-level tree reduction."""

    def compute_r(batches: Batches) -> np.ndarray:
        r_factor = np.zeros((rank, rank))
        for batch in batches:
            r_factor = np.linalg.qr(
                np.vstack([r_factor, to_matrix(batch["factors"], rank)]), "r"
            )
        return r_factor

    def reduce_partition(batches: Batches) -> Batches:
        yield pa.record_batch({"factors": from_matrix(compute_r(batches))})

    vectors = factors.select("factors")
    reduced = (
        vectors.mapInArrow(reduce_partition, "factors array<double>")
        .repartition(math.isqrt(parallelism(factors.sparkSession)), "factors")
        .mapInArrow(reduce_partition, "factors array<double>")
    )
    return compute_r(reduced.toArrow().to_batches())
