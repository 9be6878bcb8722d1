"""Scalability tests for large, skewed data: partition balance, query plans and bounded task size."""

import pytest
from pyspark.sql import functions as F

from rankloom.functions import vectors
from rankloom.operators.blocks import assign_blocks, step_sizes
from rankloom.operators.indexing import build_id_index
from rankloom.operators.joins import HotKeys, lookup_join
from rankloom.operators.ordering import number_rows, with_previous
from rankloom.queries import matrix, recommending, scoring
from rankloom.settings import Settings
from rankloom.sources.storage import Scratch
from rankloom.streaming import UserAdapter
from tests.support import make_model, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a 64-partition DataFrame where key 7 and the null key each hold a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(12_000, numPartitions=64).selectExpr(key_expr)


def max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(800).selectExpr("id AS key", "-id AS value")
    assert HotKeys(skewed).of("key") == [7]
    salted_df = lookup_join(skewed, lookup_df, "key", how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert (
        max_partition_fraction(salted_df) < 0.35 < max_partition_fraction(unsalted_df)
    )


@pytest.mark.parametrize("table_rows", [10**4, 10**9])
def test_lookup_join_never_broadcasts_left_side(spark, capsys, table_rows):
    plan = capture_plan(
        lookup_join(spark.range(10), spark.range(table_rows), "id"), capsys
    )
    assert "BuildLeft" not in plan and ("BuildRight" in plan) == (table_rows < 10**6)


def test_block_assignment_parallelism_scales_with_rating_count(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("rankloom.operators.joins.TASK_ROWS", 200)
    ratings_df = spark.range(4000).selectExpr(
        "id % 997 user_id", "id % 800 item_id", "3D rating"
    )
    blocked_df = assign_blocks(ratings_df, build_id_index(ratings_df), 8)
    assert max_partition_fraction(blocked_df) < 0.1
    expected = sorted((n % 997 % 8, n % 800 // 100) for n in range(4000))
    assert (
        collect_sorted_rows(blocked_df.select("user_block", "item_block")) == expected
    )


def test_user_adapter_parallelism_scales_with_batch_size(
    spark, as_if_large, monkeypatch, tmp_path
):
    columns = "id % 997 user_id", "1L item_id", "3D rating"
    batch_df = spark.range(4000).selectExpr(
        *columns, "timestamp_seconds(id) received_at"
    )
    batch_df = batch_df.withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz")
    )
    job = UserAdapter(
        spark, str(tmp_path), make_model(spark, {1: [1]}, {1: [1]}), Settings()
    )
    baseline_rows = collect_sorted_rows(
        job.process(batch_df, Scratch(spark)).rows["settled"]
    )
    monkeypatch.setattr("rankloom.operators.joins.TASK_ROWS", 200)
    result_df = job.process(batch_df, Scratch(spark)).rows["settled"]
    assert (
        max_partition_fraction(result_df) < 0.1
        and collect_sorted_rows(result_df) == baseline_rows
    )


def test_row_numbering_splits_skewed_group_across_tasks(spark, as_if_large):
    df = spark.range(6000).selectExpr(
        "int(id % 10 = 0) * 2 AS kind", "xxhash64(id) AS value"
    )
    numbered_df, group_sizes = number_rows(df, "kind", ["value"], "number")
    assert group_sizes == {0: 5400, 2: 600}
    assert [row[2] for row in collect_sorted_rows(numbered_df)] == [
        *range(5400),
        *range(600),
    ]
    assert len(numbered_df.inputFiles()) == 4


def test_position_assignment_splits_duplicate_ratings_across_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("rankloom.operators.matrix.COPIES_PER_ROW", 700)
    columns = "17L user_id", "7L item_id", "3D rating", "0 user_block", "0 stratum"
    steps_df = step_sizes(
        spark.range(3000).selectExpr(*columns), num_blocks=1, beta=0.5
    )
    assert collect_sorted_rows(steps_df.select("pos")) == [
        (pos,) for pos in range(3000)
    ]
    assert len(steps_df.inputFiles()) == 4


def test_lag_crosses_range_buckets_and_distinguishes_nulls_from_first_rows(spark):
    df = spark.range(-3, 4).selectExpr(
        "1 AS key", "id * 20000 AS at", "nullif(id, 0) AS value"
    )
    lagged_rows = collect_sorted_rows(with_previous(df, ["key"], "at", ["value"]))
    assert [row[3] for row in lagged_rows] == [
        None,
        (-3,),
        (-2,),
        (-1,),
        (None,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "query",
    [
        recommending.top_items_per_user,
        recommending.similar_items,
        recommending.reconstruct_matrix,
        scoring.baseline_errors,
        scoring.error_by_item,
        scoring.sampled_reconstruction_error,
        matrix.block_balance,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cartesian_product_or_broadcast(
    spark, odd_dir, as_if_large, capsys, query
):
    """The query plan does not show how many pairs are scored; the search tests cover that."""
    plan = capture_plan(query(spark, odd_dir), capsys)
    assert "Cartesian" not in plan and "Broadcast" not in plan


def test_scoring_prunes_columns_and_stays_in_the_jvm(spark, small_dir, capsys):
    plan = capture_plan(scoring.rating_residuals(spark, small_dir), capsys)
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
    assert "IsNotNull(user_id), IsNotNull(item_id), IsNotNull(rating)" in plan
    for slow_operation in ("lambda", "Python", "Arrow", "hashpartitioning"):
        assert slow_operation not in plan


@pytest.mark.parametrize("rank", [3, vectors.MAX_UNROLLED_RANK + 1])
def test_dot_and_squared_distance_are_correct_below_and_above_unroll_limit(spark, rank):
    pair_df = spark.range(1).select(
        vectors.constant_vector(2, rank).alias("a"),
        vectors.constant_vector(5, rank).alias("b"),
    )
    result_df = pair_df.select(
        vectors.dot("a", "b", rank), vectors.squared_distance("a", "b", rank)
    )
    assert collect_sorted_rows(result_df) == [(10.0 * rank, 9.0 * rank)]
