"""Tests that row summaries computed with bounding-box pruning match the full matrix product."""

import numpy as np
import pytest

from rankloom.model import Model
from rankloom.operators import product


def assert_exact_out_of_range_counts(users, items, low, high):
    scores = users @ items.T
    with np.errstate(all="ignore"):
        row_min, row_max, out_of_range_counts = product._BoundingBoxes(
            items, users
        ).scan(users, low, high)
    np.testing.assert_allclose(
        [row_min, row_max], [scores.min(axis=1), scores.max(axis=1)], 1e-12, 1e-12
    )
    assert (
        out_of_range_counts.tolist()
        == ((scores < low) | (scores > high)).sum(axis=1).tolist()
    )


def test_row_summary_prunes_most_cells(monkeypatch):
    rng = np.random.default_rng(1)
    cell_counts = []
    original_cells = product._cells

    def spy_on_cells(items, users, rows):
        cell_counts.append(len(items) * len(rows))
        return original_cells(items, users, rows)

    monkeypatch.setattr(product, "_cells", spy_on_cells)
    users = rng.normal(1, 0.5, (200, 3))
    items = rng.normal(1, 0.5, (40_000, 3))
    assert_exact_out_of_range_counts(users, items, 1.0, 5.0)
    assert sum(cell_counts) < len(users) * len(items) / 2


@pytest.mark.parametrize(
    "low, high", [(1.0, 5.0), (0.0, 0.0), (5.0, 1.0), (-np.inf, 2.0)]
)
@pytest.mark.parametrize("n_values", [1, 2, 5])
def test_counts_are_exact_for_duplicates_zeros_and_boundary_values(low, high, n_values):
    rng = np.random.default_rng(2)
    users = rng.integers(-2, 3, (700, 4))
    items = rng.integers(0, n_values, (3000, 4))
    assert_exact_out_of_range_counts(
        users.astype(float), items.astype(float), low, high
    )


def test_overflowing_vectors_do_not_affect_other_bounds():
    rng = np.random.default_rng(3)
    users = rng.random((50, 4))
    items = rng.random((2000, 4))
    users[0, 0] = items[0, 0] = 1e300
    with np.errstate(over="ignore"):
        assert_exact_out_of_range_counts(users, items, 1.0, 5.0)


def test_users_are_shuffled_once_when_all_items_fit_in_one_task(spark, monkeypatch):
    def make_vectors_df(count):
        return spark.range(count).selectExpr(
            "id", "array_repeat(double(id), 8) AS factors"
        )

    def count_shuffled_rows(user_shards_df, *_):
        return user_shards_df.count()

    monkeypatch.setattr(product, "map_against_shards", count_shuffled_rows)
    assert (
        product.reconstruct(Model(make_vectors_df(10), make_vectors_df(400_000), 8))
        == 10
    )
