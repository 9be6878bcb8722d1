"""Top-k search by dot product or cosine similarity, without scoring all pairs.

The targets are partitioned into shards of nearby vectors. Each query first searches its most
promising shard. The k-th score found there becomes a lower bound (``floor``), and the query is then
routed only to the other shards whose bounding box could beat it. The same test prunes most vectors
within a shard. There is no cap on candidates, so the result is exact unless ``recall`` is below 1.
Even then it depends only on the data, not on partitioning or batching.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.functions.arrays import from_matrix, to_matrix
from rankloom.functions.vectors import dot, is_zero
from rankloom.model import Model
from rankloom.operators.box_tree import MAX_ID, BoxTree, Splits
from rankloom.operators.joins import lookup_join
from rankloom.operators.ordering import offsets_literal
from rankloom.operators.shard_search import ShardIndex
from rankloom.operators.shards import Batches, map_against_shards
from rankloom.session import run_concurrently
from rankloom.sources.storage import Scratch, materialize

SHARD_VECTORS = 1 << 18
# These two limits bound the data collected to the driver for sharding, for any number of targets.
MAX_SHARDS = 1 << 15
MAX_LAYOUT_SAMPLE = 1 << 19
SMALLEST_IDS = 4096
TRIAL_QUERIES = 200

NEIGHBOR_SCHEMA = "id bigint, place int, other_id bigint, score double"
VISIT_COLUMNS = "id bigint, factors array<double>, floor double, floor_id bigint"


def top_items_per_user(
    model: Model,
    k: int,
    seen: DataFrame | None = None,
    recall: float = 1.0,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return each user's top ``k`` items by prediction, breaking ties by the smaller item id.

    Pairs of ``user_id`` and ``item_id`` in ``seen`` are never recommended. With ``recall`` below 1,
    the search prunes more aggressively and aims to find that fraction of the exact results.
    """
    excluded = (
        None
        if seen is None
        else seen.selectExpr("user_id AS id", "item_id AS other_id")
    )
    results = _Search(model.rank, k, recall, False, excluded).run(
        model.users, model.items, scratch
    )
    return results.toDF("user_id", "place", "item_id", "prediction")


def most_similar(
    factors: DataFrame,
    rank: int,
    k: int,
    recall: float = 1.0,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each non-zero vector by ``cosine`` similarity."""
    # Scale by the largest absolute value first so that the squares do not overflow or underflow.
    unit_vectors = materialize(
        factors.filter(~is_zero("factors"))
        .selectExpr("*", "greatest(array_max(factors), -array_min(factors)) AS peak")
        .selectExpr("id", "transform(factors, x -> x / peak) AS scaled")
        .withColumn("length", F.sqrt(dot("scaled", "scaled", rank)))
        .selectExpr("id", "transform(scaled, x -> x / length) AS factors"),
        scratch,
    )
    neighbors = _Search(rank, k, recall, True).run(unit_vectors, unit_vectors, scratch)
    return neighbors.withColumnRenamed("score", "cosine")


class _Search:
    """A distributed top-k search.

    With ``is_self_join``, queries and targets are the same unit vectors and self-matches are
    excluded.
    """

    def __init__(
        self,
        rank: int,
        k: int,
        recall: float,
        is_self_join: bool,
        excluded: DataFrame | None = None,
    ):
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                f"k must be positive and recall in (0, 1], not {k} and {recall}"
            )
        self.rank, self.k, self.recall = rank, k, recall
        self.among_peers = is_self_join
        self.excluded = excluded

    def run(
        self, queries: DataFrame, targets: DataFrame, scratch: Scratch | None
    ) -> DataFrame:
        """Return each query's top-k targets as ``id``, ``place``, ``other_id`` and ``score``."""
        spark = queries.sparkSession
        n_queries, n_targets = run_concurrently(spark, queries.count, targets.count)
        targets = targets.select("id", "factors")
        queries = queries.selectExpr(
            "id", "factors", "double('-inf') AS floor", f"{MAX_ID}L AS floor_id"
        )
        if n_targets <= SHARD_VECTORS:
            return self._in_one_shard(queries, n_queries, targets)

        # A zero query scores every target equally, so no shard can be pruned by score. Resolve it
        # from the smallest ids, and fall back to a full search if it excludes nearly all of them.
        scratch = scratch or Scratch(spark)
        zero_queries = queries.filter(is_zero("factors"))
        if not (n_zero_queries := zero_queries.count()):
            return self._across_shards(queries, targets, n_targets, scratch)
        lowest_id_targets = scratch.keep(targets.orderBy("id").limit(SMALLEST_IDS))
        results = scratch.keep(
            self._in_one_shard(zero_queries, n_zero_queries, lowest_id_targets)
        )
        resolved_ids = results.filter(f"place = {self.k}").select("id")
        remaining_queries = queries.join(resolved_ids, "id", "left_anti")
        return results.join(resolved_ids, "id", "left_semi").unionByName(
            self._across_shards(remaining_queries, targets, n_targets, scratch)
        )

    def _in_one_shard(
        self, queries: DataFrame, n_queries: int, targets: DataFrame
    ) -> DataFrame:
        routed_queries, shard = (
            df.selectExpr("*", "0 AS shard") for df in (queries, targets)
        )
        return self._visit(
            routed_queries, shard, {0: n_queries}, self._exclusions(shard)
        )

    def _across_shards(
        self, queries: DataFrame, targets: DataFrame, n_targets: int, scratch: Scratch
    ) -> DataFrame:
        shards, tree = self._lay_out(targets, n_targets, scratch)
        exclusions = (
            None if self.excluded is None else scratch.keep(self._exclusions(shards))
        )

        def search(queries: DataFrame, at_home: bool) -> DataFrame:
            routed_queries = scratch.keep(self._route(queries, tree, at_home))
            counts = dict(routed_queries.groupBy("shard").count().collect())
            return self._visit(routed_queries, shards, counts, exclusions)

        first_pass = scratch.keep(search(queries, at_home=True))
        bounded_queries = queries.join(
            first_pass.filter(f"place = {self.k}"), "id", "left"
        ).selectExpr(
            "id",
            "factors",
            "coalesce(score, floor) AS floor",
            "coalesce(other_id, floor_id) AS floor_id",
        )
        position = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("score"), "other_id")
        )
        candidates = first_pass.unionByName(search(bounded_queries, at_home=False))
        return candidates.withColumn("place", position).filter(f"place <= {self.k}")

    def _lay_out(
        self, targets: DataFrame, n_targets: int, scratch: Scratch
    ) -> tuple[DataFrame, BoxTree]:
        """Partition the targets at sample medians, then compute each shard's exact bounding box."""
        rank = self.rank
        n_shards = min(math.ceil(n_targets / SHARD_VECTORS), MAX_SHARDS)
        is_sampled = _hash_sample_predicate(
            min(512 * n_shards, MAX_LAYOUT_SAMPLE), f"{n_targets}L"
        )
        sample = targets.filter(is_sampled).toArrow().sort_by("id")
        splits = Splits.fit(
            sample["id"].to_numpy(), to_matrix(sample["factors"], rank), n_shards
        )

        def assign_shards(batches: Batches) -> Batches:
            for batch in batches:
                vectors = to_matrix(batch["factors"], rank)
                shard, points = splits.place(batch["id"].to_numpy(), vectors)
                yield _with_shard(batch, shard).append_column(
                    "point", from_matrix(points)
                )

        schema = "id bigint, factors array<double>, shard int, point array<double>"
        shards = scratch.keep(targets.mapInArrow(assign_shards, schema))
        bounds = (
            F.expr(
                f"array({', '.join(f'{agg_func}(point[{j}])' for j in range(2 * rank))})"
            )
            for agg_func in ("min", "max")
        )
        shard, low, high, min_id = (
            shards.groupBy("shard").agg(*bounds, F.min("id")).toArrow()
        )
        low = to_matrix(low, 2 * rank)
        high = to_matrix(high, 2 * rank)
        tree = BoxTree(
            splits, shard.to_numpy(), low, high, min_id.to_numpy(), self.among_peers
        )
        return shards.drop("point"), tree

    def _route(self, queries: DataFrame, tree: BoxTree, at_home: bool) -> DataFrame:
        """Route each query to the shards it needs to search.

        With ``at_home``, this is its most promising shard. Otherwise, it is every other shard that
        could beat the query's lower bound.
        """
        rank = self.rank

        def route(batches: Batches) -> Batches:
            for batch in batches:
                lower_bounds = batch["floor"].to_numpy(), batch["floor_id"].to_numpy()
                prepared = tree.prepare(
                    to_matrix(batch["factors"], rank), *lower_bounds
                )
                best_shard = tree.best_leaf(prepared)
                if at_home:
                    yield _with_shard(batch, best_shard)
                    continue
                for shard, rows in tree.open_leaves(prepared):
                    rows = rows[best_shard[rows] != shard]
                    yield _with_shard(batch.take(rows), np.full(len(rows), shard))

        return queries.mapInArrow(route, f"{VISIT_COLUMNS}, shard int")

    def _exclusions(self, shards: DataFrame) -> DataFrame | None:
        """Group excluded target ids by query and shard, so that no list exceeds the shard size."""
        if self.excluded is None:
            return None
        shard_lookup = shards.selectExpr("id AS other_id", "shard")
        return (
            lookup_join(
                self.excluded.filter("id IS NOT NULL"), shard_lookup, "other_id"
            )
            .groupBy("id", "shard")
            .agg(F.collect_set("other_id").alias("excluded"))
        )

    def _visit(
        self,
        queries: DataFrame,
        shards: DataFrame,
        counts: dict[int, int],
        exclusions: DataFrame | None,
    ) -> DataFrame:
        k, is_self_join = self.k, self.among_peers
        if exclusions is None:
            excluded_expr = (
                "array(id)" if is_self_join else "cast(NULL AS array<bigint>)"
            )
            queries = queries.selectExpr("*", f"{excluded_expr} AS excluded")
        else:
            queries = queries.join(exclusions, ["id", "shard"], "left")
        approximation_levels = (
            self._calibrate(queries, shards, counts) if self.recall < 1 else {}
        )

        def search_shard(
            ids: np.ndarray, vectors: np.ndarray, batches: Batches
        ) -> Batches:
            index = ShardIndex(ids, vectors, is_self_join)
            for batch in batches:
                yield index.top(
                    batch, k, approximation_levels.get(batch["shard"][0].as_py(), 0.0)
                )

        return map_against_shards(
            queries, shards, counts, self.rank, search_shard, NEIGHBOR_SCHEMA
        )

    def _calibrate(
        self, queries: DataFrame, shards: DataFrame, counts: dict[int, int]
    ) -> dict[int, float]:
        """Return each shard's approximation level, calibrated once on a sample of its queries."""
        k = self.k
        recall = self.recall
        is_self_join = self.among_peers

        def calibrate(
            ids: np.ndarray, vectors: np.ndarray, batches: Batches
        ) -> Batches:
            sample_batch = pa.concat_batches(list(batches))
            level = ShardIndex(ids, vectors, is_self_join).haste_for(
                sample_batch, k, recall
            )
            yield pa.record_batch(
                {"shard": sample_batch["shard"][:1], "haste": [level]}
            )

        offsets = offsets_literal(Counter(counts))
        sample = queries.filter(
            _hash_sample_predicate(
                TRIAL_QUERIES, f"{offsets}[shard + 1] - {offsets}[shard]"
            )
        )
        single_task_counts = dict.fromkeys(counts, 1)
        schema = "shard int, haste double"
        levels = map_against_shards(
            sample, shards, single_task_counts, self.rank, calibrate, schema
        )
        return dict(levels.collect())


def _hash_sample_predicate(sample_size: int, row_count_expr: str) -> str:
    """Return a SQL predicate that samples rows by id hash, independently of partitioning."""
    return f"pmod(xxhash64(id), {row_count_expr}) < {sample_size}"


def _with_shard(batch: pa.RecordBatch, shard: np.ndarray) -> pa.RecordBatch:
    return batch.append_column("shard", pa.array(shard, pa.int32()))
