"""Tests for gradients, least-squares fits and the order-independent trainers."""

import pytest

from rankloom.operators.gradients import gradients, regularized_objective
from rankloom.operators.least_squares import fold_in
from rankloom.queries import models
from rankloom.session import create_local_df
from tests import brute_force
from tests.brute_force import collect_factor_rows, group_observations, solve_ridge
from tests.support import RATINGS_SCHEMA, assert_same_vectors, make_model


def test_summed_gradients_match_finite_difference_of_objective(spark):
    ratings_df = create_local_df(
        spark, [(1, 1, 5.0), (1, 2, 0.0), (1, 2, 3.0), (2, 1, 4.0)], RATINGS_SCHEMA
    )

    def build_model(first_factor):
        user_vectors = {1: [first_factor, 0.25], 2: [0.1, 0.9]}
        return make_model(spark, user_vectors, {1: [0.2, 0.8], 2: [0.6, 0.4]})

    forward, backward = (
        regularized_objective(ratings_df, build_model(x), 0.1).first()
        for x in (0.51, 0.49)
    )
    gradient_rows = (
        gradients(ratings_df, build_model(0.5), 0.1).filter("user_id = 1").collect()
    )
    numerical_gradient = (forward.objective - backward.objective) / 0.02
    assert sum(row.grad_w[0] for row in gradient_rows) == pytest.approx(
        numerical_gradient
    )


def test_fold_in_matches_ridge_solution(spark, data_dir):
    saved_vectors = brute_force.load_saved_vectors(data_dir)
    ratings = brute_force.to_triples(brute_force.read_valid_ratings(data_dir))
    observations = group_observations(
        ratings, saved_vectors, "user"
    ) | group_observations(ratings, saved_vectors, "item")
    new_id_observations = {
        key: pair for key, pair in observations.items() if key not in saved_vectors
    }
    result_df = models.fold_in_new_ids(spark, data_dir)
    assert_same_vectors(
        collect_factor_rows(result_df),
        {key: solve_ridge(*pair, 0.1) for key, pair in new_id_observations.items()},
        1e-8,
    )
    assert_same_vectors(
        collect_factor_rows(result_df, "n_used"),
        {key: [len(new_id_observations[key][1])] * 8 for key in new_id_observations},
    )


def test_fold_in_requires_positive_regularization(spark):
    with pytest.raises(ValueError, match="reg must be positive"):
        fold_in(
            create_local_df(spark, [], RATINGS_SCHEMA),
            make_model(spark, {1: [1]}, {1: [1]}),
            reg=0,
        )
