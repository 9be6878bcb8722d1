"""Compare pruned top-k search and blocked matrix multiplication with brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.functions.arrays import from_matrix
from rankloom.operators import product, search, shard_search, shards
from rankloom.operators.box_tree import MAX_ID
from rankloom.queries import models, recommending
from rankloom.session import create_local_df
from tests import brute_force
from tests.brute_force import select_side
from tests.support import (
    dataset_path,
    make_factors_df,
    make_model,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(search, "SHARD_VECTORS", 40)
    monkeypatch.setattr(search, "SMALLEST_IDS", 20)
    monkeypatch.setattr(product, "SHARD_ITEMS", 10)
    monkeypatch.setattr(product, "BLOCK_ITEMS", 4)
    monkeypatch.setattr(shard_search, "LEAF_VECTORS", 5)
    monkeypatch.setattr(shards, "MIN_SLICE_QUERIES", 30)


def assert_same_rankings(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], atol=1e-12
    )


def make_skewed_vectors(seed, count):
    """Return random vectors keyed by large IDs, with a third identical and the last five zero."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 4))
    vectors[: count // 3], vectors[-5:] = [2.0, 1.5, -0.25, 1.0], 0
    return dict(zip((2**60 + rng.permutation(count)).tolist(), vectors))


def make_query_batch(vectors, excluded=None):
    return pa.record_batch(
        {
            "id": np.arange(len(vectors)),
            "factors": from_matrix(vectors),
            "floor": np.full(len(vectors), -np.inf),
            "floor_id": np.full(len(vectors), MAX_ID),
            "excluded": pa.array(
                excluded or [None] * len(vectors), pa.list_(pa.int64())
            ),
        }
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 5), st.integers(1, 90), st.integers(1, 12))
def test_shard_search_is_exact_with_tied_scores(seed, rank, n_targets, k):
    rng = np.random.default_rng(seed)
    targets, queries = (rng.integers(-2, 3, (n, rank)) / 10 for n in (n_targets, 12))
    excluded = [rng.integers(0, 95, rng.integers(0, 60)).tolist() for _ in queries]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shard_search, "LEAF_VECTORS", 3)
        index = shard_search.ShardIndex(np.arange(n_targets), targets, unit=False)
    actual = index.top(make_query_batch(queries, excluded), k, haste=0.0)
    excluded_pairs = {
        (query, target) for query, ids in enumerate(excluded) for target in ids
    }
    expected = brute_force.top_k(
        dict(enumerate(queries)), dict(enumerate(targets)), k, excluded=excluded_pairs
    )
    assert list(zip(*actual.to_pydict().values())) == expected


@pytest.mark.parametrize("kind", ["scattered", "copies", "zero queries"])
def test_search_prunes_most_pairs(monkeypatch, kind):
    rng = np.random.default_rng(3)
    targets = rng.normal(size=(40_000, 4))
    queries = rng.normal(size=(200, 4))
    if kind == "copies":
        targets[:] = targets[0]
    if kind == "zero queries":
        queries[:] = 0
    index = shard_search.ShardIndex(np.arange(len(targets)), targets, unit=False)
    original_scan, query_counts = index._scan, []

    def counting_scan(search, leaf, rows):
        query_counts.append(len(rows))
        original_scan(search, leaf, rows)

    monkeypatch.setattr(index, "_scan", counting_scan)
    index.top(make_query_batch(queries), 10, haste=0.0)
    assert sum(query_counts) * shard_search.LEAF_VECTORS < 0.2 * len(targets) * len(
        queries
    )


def test_scored_pairs_grow_sublinearly_with_item_count(monkeypatch):
    vectors = brute_force.load_saved_vectors(dataset_path("sf0.01"))
    rng = np.random.default_rng(4)
    users, items = (
        np.array(list(select_side(vectors, side).values())) for side in ("user", "item")
    )
    query_batch = make_query_batch(users[:200])
    original_scan = shard_search.ShardIndex._scan
    n_scored = []

    def counting_scan(index, search, leaf, rows):
        n_scored[-1] += len(rows) * len(index._members[leaf])
        original_scan(index, search, leaf, rows)

    for n_items in (2_500, 25_000, 250_000):
        synthetic_items = rng.multivariate_normal(
            items.mean(0), np.cov(items.T), n_items
        )
        index = shard_search.ShardIndex(np.arange(n_items), synthetic_items, unit=False)
        pruning_factor = index.haste_for(query_batch, 10, recommending.TARGET_RECALL)
        n_scored.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(shard_search.ShardIndex, "_scan", counting_scan)
            index.top(query_batch, 10, pruning_factor)
    assert n_scored[1] <= 3 * n_scored[0] and n_scored[2] <= 3 * n_scored[1]


def test_approx_search_is_independent_of_partitioning_and_batch_size(
    spark, monkeypatch
):
    monkeypatch.setattr(shard_search, "LEAF_VECTORS", 16)
    monkeypatch.setattr(search, "SHARD_VECTORS", 800)
    vectors = dict(enumerate(np.random.default_rng(6).normal(0.5, 0.5, (1500, 8))))
    model = make_model(spark, vectors, vectors)
    baseline = collect_sorted_rows(search.top_items_per_user(model, 5, recall=0.9))
    assert baseline != collect_sorted_rows(search.top_items_per_user(model, 5))

    monkeypatch.setattr(shards, "MAX_SLICE_QUERIES", 300)
    reordered_model = make_model(spark, *[dict(reversed(vectors.items()))] * 2)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        assert (
            collect_sorted_rows(
                search.top_items_per_user(reordered_model, 5, recall=0.9)
            )
            == baseline
        )


@pytest.mark.parametrize("k", [3, 50])
def test_recommendations_across_shards(spark, small_shards, as_if_large, k):
    users = make_skewed_vectors(1, 90)
    items = make_skewed_vectors(2, 300)
    first_user, second_user, *other_users = users
    seen = {(first_user, item) for item in items} | {
        (second_user, item) for item in list(items)[2:]
    }
    seen |= {
        (user, item)
        for user in other_users
        for item in items
        if (user + 3 * item) % 7 == 0
    }
    seen_df = create_local_df(
        spark, [*seen, (None, 1), (first_user, None)], "user_id long, item_id long"
    )
    result_df = search.top_items_per_user(make_model(spark, users, items), k, seen_df)
    assert_same_rankings(
        collect_sorted_rows(result_df),
        brute_force.top_k(users, items, k, excluded=seen),
    )


def test_neighbors_across_shards(spark, small_shards, as_if_large):
    vectors = make_skewed_vectors(4, 300)
    result_df = search.most_similar(make_factors_df(spark, vectors), 4, 5)
    assert_same_rankings(
        collect_sorted_rows(result_df), brute_force.find_nearest_neighbors(vectors, 5)
    )


def test_cosine_similarity_avoids_overflow_and_underflow(spark):
    vectors = {1: [3e200, 4e200], 2: [4e-200, 3e-200]}
    result_df = search.most_similar(make_factors_df(spark, vectors), 2, 5)
    assert_same_rankings(
        collect_sorted_rows(result_df), [(1, 1, 2, 0.96), (2, 1, 1, 0.96)]
    )


@pytest.mark.parametrize("by_cosine", [False, True])
def test_approx_search_recall_is_near_target(spark, monkeypatch, by_cosine):
    monkeypatch.setattr(shard_search, "LEAF_VECTORS", 16)
    matrix = np.random.default_rng(6).normal(0.5, 0.5, (2000, 8))
    vectors = dict(enumerate(matrix))
    if by_cosine:
        result_df = search.most_similar(
            make_factors_df(spark, vectors), 8, 5, recall=0.95
        )
        matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    else:
        result_df = search.top_items_per_user(
            make_model(spark, vectors, vectors), 5, recall=0.95
        )
    scores = matrix @ matrix.T - by_cosine * 9 * np.eye(len(matrix))
    query, _, target, score = map(np.array, zip(*collect_sorted_rows(result_df)))
    assert len(query) == 5 * len(matrix)
    np.testing.assert_allclose(score, scores[query, target])
    assert 0.92 < np.mean(scores[query, target] >= np.sort(scores)[query, -5]) < 1


@pytest.mark.parametrize(
    "query", [recommending.top_items_per_user, recommending.approx_top_items_per_user]
)
def test_top_items(spark, data_dir, query):
    vectors = brute_force.load_saved_vectors(data_dir)
    seen = {
        (row["user_id"], row["item_id"])
        for row in brute_force.read_rows(data_dir, "ratings")
    }
    users = select_side(vectors, "user")
    items = select_side(vectors, "item")
    expected = brute_force.top_k(users, items, 10, excluded=seen)
    assert_same_rankings(collect_sorted_rows(query(spark, data_dir)), expected)


def test_similar_items(spark, data_dir):
    expected = brute_force.find_nearest_neighbors(
        select_side(brute_force.load_saved_vectors(data_dir), "item"), 10
    )
    assert_same_rankings(
        collect_sorted_rows(recommending.similar_items(spark, data_dir)), expected
    )


def test_similar_users(spark, data_dir):
    expected = brute_force.find_nearest_neighbors(
        select_side(brute_force.load_saved_vectors(data_dir), "user"), 5
    )
    actual = collect_sorted_rows(recommending.approx_similar_users(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) >= 0.9 * len(expected)


def test_ranking_quality(spark, data_dir):
    vectors = brute_force.load_saved_vectors(data_dir)
    dated_rows = [
        row for row in brute_force.read_valid_ratings(data_dir) if row["rated_at"]
    ]
    seen = {
        (r["user_id"], r["item_id"])
        for r in dated_rows
        if str(r["rated_at"]) < "2024-07-01"
    }
    relevant_by_user = defaultdict(set)
    for user, item, rating in brute_force.known(
        brute_force.to_triples(dated_rows), vectors
    ):
        if rating >= 4 and (user, item) not in seen:
            relevant_by_user[user].add(item)
    metrics = []
    for user, relevant in relevant_by_user.items():
        query = {user: vectors["user", user]}
        items = select_side(vectors, "item")
        top_items = brute_force.top_k(query, items, 10, excluded=seen)
        gains = [
            1 / math.log2(rank + 1)
            for _, rank, item, _ in top_items
            if item in relevant
        ]
        ideal_dcg = sum(
            1 / math.log2(rank + 2) for rank in range(min(10, len(relevant)))
        )
        metrics.append(
            (len(gains) / 10, len(gains) / len(relevant), sum(gains) / ideal_dcg)
        )
    expected = len(metrics), 10 * np.sum(metrics, axis=0)[0], *np.mean(metrics, axis=0)
    assert tuple(
        recommending.ranking_quality(spark, data_dir).first()
    ) == pytest.approx(expected)


def compute_prediction_matrix(data_dir):
    vectors = brute_force.load_saved_vectors(data_dir)
    users, items = (
        dict(sorted(select_side(vectors, side).items())) for side in ("user", "item")
    )
    return (
        list(users),
        np.array(list(users.values())) @ np.array(list(items.values())).T,
    )


def test_row_summaries(spark, data_dir, small_shards):
    users, predictions = compute_prediction_matrix(data_dir)
    rows = collect_sorted_rows(recommending.reconstruct_matrix(spark, data_dir))
    assert [row[0] for row in rows] == users
    expected = [
        (len(p), p.min(), p.max(), p.mean(), np.sum((p < 1) | (p > 5)))
        for p in predictions
    ]
    np.testing.assert_allclose([row[1:] for row in rows], expected, atol=1e-12)


def test_reconstruct_returns_each_user_item_pair_once(spark, small_shards):
    users = make_skewed_vectors(7, 70)
    items = make_skewed_vectors(8, 25)
    rows = collect_sorted_rows(product.reconstruct(make_model(spark, users, items)))
    assert [row[:2] for row in rows] == [
        (u, i) for u in sorted(users) for i in sorted(items)
    ]
    np.testing.assert_allclose(
        [row[2] for row in rows], [users[u] @ items[i] for u, i, _ in rows]
    )


def test_singular_values(spark, data_dir):
    _, predictions = compute_prediction_matrix(data_dir)
    values = np.linalg.svd(predictions, compute_uv=False)[:8]
    expected = list(
        zip(range(1, 9), values, np.cumsum(values**2) / np.sum(predictions**2))
    )
    np.testing.assert_allclose(
        collect_sorted_rows(models.model_singular_values(spark, data_dir)), expected
    )


def test_singular_values_beyond_rank_are_zero(spark):
    users = {key: np.array([0.1, 0.7, 0.3]) * key for key in range(1, 9)}
    rows = collect_sorted_rows(
        product.singular_values(make_model(spark, users, dict(enumerate(np.eye(3)))))
    )
    assert rows[1:] == [(2, 0.0, 1.0), (3, 0.0, 1.0)]


def test_queries_handle_empty_model(spark, empty_dir):
    for query_name in ("top_items_per_user", "similar_items", "reconstruct_matrix"):
        assert getattr(recommending, query_name)(spark, empty_dir).isEmpty()
    assert collect_sorted_rows(recommending.ranking_quality(spark, empty_dir)) == [
        (0, 0, None, None, None)
    ]
    spectrum = collect_sorted_rows(models.model_singular_values(spark, empty_dir))
    assert spectrum == [(position, 0.0, None) for position in range(1, 9)]


def test_model_without_items_returns_empty_results(spark):
    model = make_model(spark, {1: [1.0, 2.0]}, {})
    assert search.top_items_per_user(model, 3).isEmpty()
    assert product.summarize_rows(model, 1, 5).isEmpty()
