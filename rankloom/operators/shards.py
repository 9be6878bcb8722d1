"""Co-partitioning of query vectors with size-bounded shards of target vectors.

Used by both the pruned search and the blocked matrix product: each task holds one shard in memory
and streams a slice of the queries routed to it. A hot shard gets many slices and is replicated once
per slice, so task size stays bounded as the data grows.
"""

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankloom.functions.arrays import to_matrix
from rankloom.operators.ordering import offsets_literal
from rankloom.session import parallelism

MIN_SLICE_QUERIES = 1_000
MAX_SLICE_QUERIES = 250_000

Batches = Iterator[pa.RecordBatch]


def map_against_shards(
    queries: DataFrame,
    targets: DataFrame,
    query_counts: Mapping[int, int],
    rank: int,
    func: Callable[[np.ndarray, np.ndarray, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func(ids, vectors, batches)`` for each shard and slice of the queries routed to it.

    Both DataFrames must have ``shard``, ``id`` and ``factors`` columns. The shard is passed to
    ``func`` sorted by id. ``query_counts`` gives the number of queries for each shard that has any.
    """
    queries_per_task = math.ceil(
        sum(query_counts.values()) / parallelism(queries.sparkSession)
    )
    slice_size = min(max(queries_per_task, MIN_SLICE_QUERIES), MAX_SLICE_QUERIES)
    slice_counts = Counter(
        {shard: math.ceil(n / slice_size) for shard, n in query_counts.items()}
    )
    offsets = offsets_literal(slice_counts)
    task_bounds = (
        f"get({offsets}, shard) AS first_task",
        f"get({offsets}, shard + 1) AS end_task",
    )

    sliced_queries = queries.selectExpr("*", *task_bounds).selectExpr(
        *queries.columns,
        "int(first_task + pmod(xxhash64(id), end_task - first_task)) AS task",
        "false AS is_target",
    )
    replicated_targets = (
        targets.selectExpr("id", "factors", *task_bounds)
        .filter("first_task < end_task")
        .selectExpr(
            "id",
            "factors",
            "explode(sequence(int(first_task), int(end_task) - 1)) AS task",
            "true AS is_target",
        )
    )

    def process_partition(batches: Batches) -> Batches:
        target_batches = []
        for batch in batches:
            n_targets = batch["is_target"].true_count
            target_batches.append(batch[:n_targets].select(["id", "factors"]))
            if n_targets < len(batch):
                shard = pa.Table.from_batches(target_batches).sort_by("id")
                if len(shard):
                    query_batches = itertools.chain([batch[n_targets:]], batches)
                    vectors = to_matrix(shard["factors"], rank)
                    yield from func(shard["id"].to_numpy(), vectors, query_batches)

    return (
        sliced_queries.unionByName(replicated_targets, allowMissingColumns=True)
        .repartitionById(max(slice_counts.total(), 1), "task")
        .sortWithinPartitions("is_target", ascending=False)
        .drop("task")
        .mapInArrow(process_partition, schema)
    )
