"""Tests for k-core filtering of ratings, model compression and user segmentation."""

import numpy as np
import pytest

from rankloom import load_model
from rankloom.operators import product
from rankloom.operators.cores import filter_k_core
from rankloom.operators.segments import segment_vectors
from rankloom.queries import matrix, models
from rankloom.session import create_local_df
from tests import brute_force
from tests.brute_force import select_side
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_vectors,
    make_factors_df,
    make_model,
    collect_sorted_rows,
    collect_vector_dict,
)


def test_k_core_removes_low_degree_ids_iteratively_and_counts_duplicates_once(
    spark, as_if_large
):
    core_rows = [(1, 1, 5.0), (1, 1, 5.0), (1, 2, 0.0), (2, 1, 3.0), (2, 2, 3.0)]
    chain_rows = [(2, 3, 1.0), (3, 3, 1.0), (3, 4, 1.0), (4, 4, 1.0), (4, 4, 2.0)]
    assert (
        collect_sorted_rows(
            filter_k_core(
                create_local_df(spark, core_rows + chain_rows, RATINGS_SCHEMA), 2
            )
        )
        == core_rows
    )


def test_k_core_matches_brute_force(spark, small_dir, tmp_path):
    core, previous_core = (
        sorted(brute_force.to_triples(brute_force.read_valid_ratings(small_dir))),
        None,
    )
    while core != previous_core:
        degrees = brute_force.count_ratings_by_id(
            {(user, item, None) for user, item, _ in core}
        )
        previous_core = core
        core = [
            row
            for row in core
            if min(degrees["user", row[0]], degrees["item", row[1]]) >= 10
        ]
    assert (
        collect_sorted_rows(matrix.trim_to_rating_core(spark, small_dir, str(tmp_path)))
        == core
    )
    assert len(brute_force.read_rows(tmp_path, "ratings")) == len(core)


def test_compression_matches_truncated_svd(spark, data_dir, tmp_path):
    saved_vectors = brute_force.load_saved_vectors(data_dir)
    users, items = (
        dict(sorted(select_side(saved_vectors, side).items()))
        for side in ("user", "item")
    )
    u, singular_values, vt = np.linalg.svd(
        np.array([*users.values()]) @ np.array([*items.values()]).T
    )
    scale = np.sqrt(singular_values[:5]) * np.sign(
        vt[range(5), np.abs(vt[:5]).argmax(1)]
    )
    keys = [("user", key) for key in users] + [("item", key) for key in items]
    expected = dict(zip(keys, np.vstack([u[:, :5], vt[:5].T]) * scale))
    result_df = models.compress_model(spark, data_dir, str(tmp_path))
    assert_same_vectors(brute_force.collect_factor_rows(result_df), expected)
    assert_same_vectors(
        collect_vector_dict(load_model(spark, str(tmp_path), 5)), expected
    )


def test_factors_beyond_the_true_rank_are_zero(spark):
    model = make_model(spark, {1: [3, 3], 2: [-4, -4], 3: [0, 0]}, {1: [-2, -3]})
    expected = {
        ("user", 1): [-3, 0],
        ("user", 2): [4, 0],
        ("user", 3): [0, 0],
        ("item", 1): [5, 0],
    }
    assert_same_vectors(collect_vector_dict(product.compress(model, 2)), expected)


def test_segmentation_nearly_converges_and_is_no_worse_than_initial_split(
    spark, small_dir, tmp_path
):
    users = select_side(brute_force.load_saved_vectors(small_dir), "user")
    ids, labels, distances = zip(
        *collect_sorted_rows(models.segment_users(spark, small_dir, str(tmp_path)))
    )
    assert list(ids) == sorted(key for key, vector in users.items() if vector.any())
    points, labels = np.array([users[key] for key in ids]), np.array(labels) - 1
    centroids = np.array([points[labels == label].mean(0) for label in range(8)])
    squared_distances = np.square(points[:, None] - centroids).sum(2)
    np.testing.assert_allclose(
        distances, squared_distances[range(len(ids)), labels], atol=1e-12
    )
    assert squared_distances.min(1).sum() >= 0.995 * sum(distances)
    octant_labels = (points > points.mean(0))[:, :3] @ [1, 2, 4]
    octants = (points[octant_labels == label] for label in set(octant_labels))
    assert sum(distances) <= sum(
        len(members) * members.var(0).sum() for members in octants
    )
    centroid_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/segment_centers.parquet")
    )
    np.testing.assert_allclose([row[2] for row in centroid_rows], centroids)


@pytest.mark.parametrize("n_distinct, n_segments", [(0, 0), (1, 1), (3, 3), (9, 8)])
def test_segmentation_produces_no_empty_segments(spark, n_distinct, n_segments):
    vectors = {key: [0.1, 0.1, 0.1, key % n_distinct] for key in range(3 * n_distinct)}
    rows = collect_sorted_rows(
        segment_vectors(make_factors_df(spark, vectors), 4, 8).members
    )
    assert {row[1] for row in rows} == set(range(1, n_segments + 1))
    assert len({(key % n_distinct, label) for key, label, _ in rows}) == n_distinct


def test_empty_tables_return_no_rows(spark, empty_dir):
    for query in (
        matrix.trim_to_rating_core,
        models.compress_model,
        models.segment_users,
    ):
        assert query(spark, empty_dir).collect() == []
