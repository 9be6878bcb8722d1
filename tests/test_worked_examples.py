"""Check queries against hand-computed results on a tiny dataset."""

from datetime import datetime
from math import inf, nan

import pytest

from rankloom.queries import matrix, models, run_logs, text_audits
from tests.odd_dataset import write_dataset
from tests.support import collect_sorted_rows

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 10, 1)


def make_vector(first_factor):
    return [float(first_factor)] + [0.0] * 7


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    """Write a dataset with valid ratings for user and item IDs 1, 2 and 4 (indexes 0, 1 and 2)."""
    ratings = [
        (1, 1, 5.0),
        (1, 2, 3.0),
        (2, 1, 4.0),
        (2, 4, 0.0),
        (4, 2, 2.0),
        (4, 4, 5.0),
    ]
    ratings += [(None, 1, 3.0), (9, 9, nan)]
    tables = {
        "ratings": [
            *((*rating, EARLY, EARLY) for rating in ratings),
            (1, 1, 1.0, LATE, LATE),
        ],
        "user_factors": [
            (6, make_vector(7)),
            (2, make_vector(2)),
            (1, make_vector(1)),
            (4, make_vector(0)),
        ],
        "item_factors": [(1, make_vector(2)), (2, make_vector(nan)), (3, [1.0])],
        "user_updates": [
            (1, 1, make_vector(4)),
            (1, 3, make_vector(2)),
            (1, 3, make_vector(2)),
            (1, 9, [1.0]),
            (2, 3, make_vector(0)),
            (5, 1, make_vector(1)),
        ],
        "item_updates": [(2, 1, make_vector(1)), (2, 2, make_vector(4))],
        "w_lines": [
            (1, "1,0,0,0,0,0"),
            (2, " 0.5,0,0,0,0,0"),
            (3, "1,2"),
            (4, "0,0,0,0,0,0"),
        ],
        "h_pieces": [(1, 1, "4,inf"), *((line, 1, "0,0") for line in range(2, 7))],
        "epoch_log": [
            (1, 1, 40.0, 4.0, 3.0),
            (1, 2, 30.0, 4.0, 1.0),
            (1, 3, 20.0, 3.999999, 1.0),
            (1, 3, 20.0, 3.999999, 1.0),
            (1, 4, 25.0, 9.0, 9.0),
            (2, 1, 10.0, None, 1.0),
            (2, 5, inf, 1.0, 1.0),
        ],
    }
    return write_dataset(tmp_path_factory.mktemp("tiny"), tables)


EXPECTED = {
    # Only one factor matrix plateaus in epoch 2, and both in epoch 3. Increases also count as converged.
    run_logs.convergence_flags: [
        (1, 1, False),
        (1, 2, False),
        (1, 3, True),
        (1, 4, True),
        (2, 1, False),
        (2, 5, False),
    ],
    run_logs.early_stop_report: [
        (1, 4, 3, 1, 20.0, 25.0, False),
        (2, 2, None, 0, None, None, True),
    ],
    matrix.matrix_shape: [(7, 2, 3, 3, 4, 4, 6, 1, 6 / 9)],
    # With eight blocks, users map to blocks 0, 1 and 2, and items to blocks 0, 2 and 5.
    matrix.stratum_offsets: [
        (0, 3, 0),
        (1, 0, 3),
        (2, 1, 3),
        (3, 1, 4),
        (4, 1, 5),
        (5, 0, 6),
        (6, 0, 6),
        (7, 1, 6),
    ],
    # Each cell is in its own block. The blocks occupy 3 of 4 strata, 5 of 8, and 6 in larger grids.
    matrix.block_balance: [
        (4, 6, 2, 4, 7 / 4),
        (8, 6, 2, 6, 7 / 6),
        (16, 6, 2, 7, 1.0),
        (32, 6, 2, 7, 1.0),
        (64, 6, 2, 7, 1.0),
    ],
    models.factor_delta: [("item", 0, 0.0), ("user", 2, 1.0 + 4.0)],
    models.factor_delta_by_round: [
        ("item", 1, 0, 1, 0.0),
        ("item", 2, 1, 0, 9.0),
        ("user", 1, 1, 1, 9.0),
        ("user", 3, 2, 0, 4.0 + 4.0),
    ],
    models.model_coverage: [
        ("item", 2, "not_finite", 2),
        ("item", 3, "wrong_rank", 0),
        ("item", 4, "missing", 2),
        ("user", 4, "zero", 2),
        ("user", 6, "unrated", 0),
    ],
    text_audits.validate_dense_files: [
        ("item", "absent", 1, 1, 2, 4, 4),
        ("item", "damaged", 1, 1, 2, 2, 2),
        ("item", "sound", 1, 1, 3, 1, 1),
        ("user", "damaged", 1, 0, 0, 3, 3),
        ("user", "sound", 2, 2, 5, 1, 2),
        ("user", "zero", 1, 1, 2, 4, 4),
    ],
    # For ratings 5, 1 and 4, the factor tables predict 2, 2 and 4, and the dense files 4, 4 and 2.
    text_audits.compare_models: [(3, 10 / 3, 14 / 3, 2, 1, 2.0)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(spark, tiny, query):
    assert collect_sorted_rows(query(spark, tiny)) == EXPECTED[query]


def test_filled_factors_are_sorted_by_id(spark, tiny, as_if_large):
    first_factors = [
        row for row in models.fill_id_gaps(spark, tiny).collect() if row.factor_no == 1
    ]
    assert [(row.id, row.factor_value) for row in first_factors] == list(
        enumerate([1, 2, 0, 0, 0, 7], 1)
    )


def test_blend_is_trained_on_earlier_ratings(spark, tiny, tmp_path):
    # Feature rows (1, 2, 4) and (1, 4, 2) have Gram matrix [[21, 17], [17, 21]] and ratings 5 and 4.
    determinant = 21.1**2 - 17**2
    dual_coef_1 = (21.1 * 5 - 17 * 4) / determinant
    dual_coef_2 = (21.1 * 4 - 17 * 5) / determinant
    [row] = collect_sorted_rows(text_audits.blend_models(spark, tiny, str(tmp_path)))
    assert row == pytest.approx(
        (1, 1, 1.0, 2.0, 4.0, 21 * dual_coef_1 + 17 * dual_coef_2)
    )
    weights = dict(spark.read.parquet(f"{tmp_path}/blend_weights.parquet").collect())
    assert len(weights) == 3 and weights["intercept"] == pytest.approx(
        dual_coef_1 + dual_coef_2
    )
