"""Lookup joins by id that handle skewed join keys."""

import math
import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.planning import with_pushdown_barrier
from rankloom.operators.sketching import (
    ROW_COUNT,
    frequent_items_sketch,
    compute_sketches,
)
from rankloom.session import (
    estimate_size_bytes,
    parallelism,
    get_shuffle_partitions,
    will_be_broadcast,
)

# Tables below this size fit easily in a single task, so skew detection is skipped.
MIN_SKEWED_BYTES = 8 << 20
PROBE_FRACTION = 0.01
MAX_HOT_KEYS = 1000
# Salts are hashed to partitions, so several per partition are needed for an even distribution.
SALTS_PER_PARTITION = 16
# Approximate maximum number of rows sorted per task, when the row count is known.
TASK_ROWS = 500_000


class HotKeys:
    """Detects keys that are frequent enough to overload a shuffle partition.

    All id columns are sampled in one pass on first access and the result is cached, so repeated
    joins on a table pay the cost once. Detection only affects partitioning, never results.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._found: dict[str, list[int]] | None = None
        self._lock = threading.Lock()

    def of(self, column: str) -> list[int]:
        """Return up to ``MAX_HOT_KEYS`` hot keys of an integer column."""
        with self._lock:
            if self._found is None:
                self._found = self._probe()
        return self._found.get(column, [])

    def _probe(self) -> dict[str, list[int]]:
        if estimate_size_bytes(self._rows) < MIN_SKEWED_BYTES:
            return {}
        columns = [
            name for name, dtype in self._rows.dtypes if dtype in ("int", "bigint")
        ]
        n_parts = min(get_shuffle_partitions(self._rows.sparkSession), MAX_HOT_KEYS)
        sample = self._rows.select(*columns).sample(PROBE_FRACTION, seed=0)
        sketches = {
            f"frequent_{index}": frequent_items_sketch(
                f"`{name}`", n_parts, 10 * MAX_HOT_KEYS
            )
            for index, name in enumerate(columns)
        }
        total, *frequent_items = compute_sketches(
            sample, total=ROW_COUNT, **sketches
        ).first()
        return {
            name: sorted(
                key
                for key, count in counts
                if key is not None and count * n_parts > total
            )
            for name, counts in zip(columns, frequent_items)
        }


def repartition_if_needed(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by join or window keys if the session would use too few partitions."""
    n_tasks = math.ceil(n_rows / TASK_ROWS)
    # AQE coalesces partitions by compressed size, down to as few as one per core.
    if n_tasks <= min(
        parallelism(rows.sparkSession), get_shuffle_partitions(rows.sparkSession)
    ):
        return rows
    return rows.repartition(
        max(n_tasks, get_shuffle_partitions(rows.sparkSession)), *keys
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Join rows to a lookup table with one row per key (inner, left, semi or anti).

    A table within Spark's broadcast threshold is broadcast to avoid a shuffle. Otherwise, rows
    with a hot or null key are salted, and hot lookup rows are replicated for each salt. AQE skew
    handling alone is not enough: Spark skips it when an aggregation on the same key follows.
    Given an estimate of ``n_rows``, the partition count scales to keep task size bounded.
    """
    if will_be_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    if how == "inner":
        # With an inner join Spark could broadcast the large side instead, since millions of
        # sorted or repeated rows compress well enough to fall under the broadcast threshold.
        joined = lookup_join(
            rows, lookup_df.selectExpr("*", "true AS _found"), key, "left", hot, n_rows
        )
        with_barrier = joined.withColumn(
            "_found", with_pushdown_barrier(F.col("_found"))
        )
        return with_barrier.filter("_found").drop("_found")
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    is_hot = F.col(key).isin((hot or HotKeys(rows)).of(key))
    # Salt by input partition id, which also spreads duplicate rows and is stable on retry.
    salt = F.when(
        is_hot | F.col(key).isNull(), F.spark_partition_id() % n_salts
    ).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    return (
        repartition_if_needed(rows.withColumn("_salt", salt), n_rows, key, "_salt")
        .join(lookup_df.withColumn("_salt", F.explode(all_salts)), [key, "_salt"], how)
        .drop("_salt")
    )
