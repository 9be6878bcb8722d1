"""Check that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pytest

from rankloom.operators import matrix as operators
from rankloom.queries import matrix, scoring
from tests import brute_force
from tests.support import dataset_path, collect_sorted_rows


@pytest.fixture(params=["ordinary", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else dataset_path("sf0.01")


def test_approx_matrix_shape(spark, data_dir, as_if_large):
    ratings = brute_force.to_triples(brute_force.read_valid_ratings(data_dir))
    users, items, _ = zip(*ratings)
    exact_counts = len(set(users)), len(set(items)), len(set(zip(users, items)))
    n_ratings, *estimates = matrix.approx_matrix_shape(spark, data_dir).first()
    assert n_ratings == len(ratings)
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_heavy_hitters(spark, data_dir, as_if_large):
    ratings = brute_force.to_triples(brute_force.read_valid_ratings(data_dir))
    frequencies = {
        key: n / len(ratings)
        for key, n in brute_force.count_ratings_by_id(ratings).items()
    }
    actual = {
        (row.side, row.id): row
        for row in matrix.approx_heavy_ids(spark, data_dir).collect()
    }
    assert {
        key for key, frequency in frequencies.items() if frequency >= 0.004
    } <= actual.keys()
    for key, row in actual.items():
        assert row.n_total == len(ratings) and frequencies[key] >= 0.002
        assert row.n_estimate / row.n_total == pytest.approx(
            frequencies[key], abs=0.001
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ratings_df = spark.range(400_000).selectExpr(
        "if(id % 250 = 0, -1, id) user_id", "id item_id"
    )
    [(side, key, estimate, _)] = collect_sorted_rows(
        operators.approx_heavy_hitters(ratings_df, 0.004, 0.0005)
    )
    assert (side, key) == ("user", -1) and estimate == pytest.approx(1600, abs=200)


def test_error_quantiles(spark, data_dir, as_if_large):
    vectors, ratings = brute_force.load_model_and_ratings(data_dir)
    errors = np.sort(np.abs(brute_force.compute_residuals(ratings, vectors)))
    rows = collect_sorted_rows(scoring.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (pct, len(errors)) for pct in (25, 50, 75, 90, 99)
    ]
    for pct, n, estimate in rows:
        low = math.floor((pct / 100 - 0.001) * n)
        high = math.ceil((pct / 100 + 0.001) * n)
        assert errors[low - 1] - 1e-12 <= estimate <= errors[min(high, n - 1)] + 1e-12


def test_sampled_error(spark, data_dir):
    ratings = brute_force.to_triples(brute_force.read_valid_ratings(data_dir))
    squared_errors = (
        brute_force.compute_residuals(ratings, brute_force.load_saved_vectors(data_dir))
        ** 2
    )
    row = scoring.sampled_reconstruction_error(spark, data_dir).first()
    expected_std_error = squared_errors.std() / math.sqrt(row.n_sampled)
    assert row.n == len(ratings)
    assert row.n_sampled == pytest.approx(row.n / 10, abs=1.5 * math.sqrt(row.n))
    assert row.mse_estimate == pytest.approx(
        squared_errors.mean(), abs=5 * expected_std_error
    )
    assert row.std_error == pytest.approx(expected_std_error, rel=0.3)


def test_approx_queries_handle_empty_input(spark, empty_dir):
    assert collect_sorted_rows(matrix.approx_matrix_shape(spark, empty_dir)) == [
        (0, 0, 0, 0)
    ]
    assert collect_sorted_rows(
        scoring.sampled_reconstruction_error(spark, empty_dir)
    ) == [(0, 0, None, None)]
    assert matrix.approx_heavy_ids(spark, empty_dir).isEmpty()
    assert scoring.approx_error_quantiles(spark, empty_dir).isEmpty()
