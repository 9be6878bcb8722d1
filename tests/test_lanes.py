"""Tests that training shuffle volume scales with the ratings and lane count never affects results."""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from rankloom import Settings, factorize
from rankloom.operators import grids
from rankloom.plans.training import (
    build_grid,
    resume_training,
    start_resumable_training,
)
from rankloom.session import create_local_df
from rankloom.sources.storage import Scratch
from rankloom.streaming import OnlineTrainer
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_vectors,
    collect_sorted_rows,
    collect_vector_dict,
)


@pytest.fixture
def ratings(spark):
    """Return random ratings for 400 users and 20 items, with one hot item and one hot user."""
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(20)) for _ in range(2500)]
    pairs += [(user, 7) for user in range(400)] + [
        (17, item % 20) for item in range(250)
    ]
    return create_local_df(
        spark, [(*pair, float(rng.randrange(6))) for pair in pairs], RATINGS_SCHEMA
    )


def fit_test_geometry(settings, scale, cores=12):
    n_users = 27_000 * scale
    geometry = grids.choose_geometry(320_000 * scale, n_users, 3_600 * scale, settings)
    return grids.fit_lanes(geometry, n_users, settings.rank, cores)


@pytest.mark.parametrize("scale", [10, 100, 600])
def test_round_count_stays_bounded_as_ratings_grow(scale):
    geometry = fit_test_geometry(Settings(), scale)
    assert (
        not geometry.posts and 10 <= geometry.lanes.slots <= geometry.epoch_rounds <= 13
    )


@pytest.mark.parametrize(
    "hashed, pages", [(True, 1), (True, 4), (False, 1), (False, 5)]
)
def test_rounds_preserve_update_order_and_colocate_user_and_item_pages(hashed, pages):
    for n_blocks, requested_lanes in product((1, 2, 7), range(1, 30)):
        geometry = grids.Geometry(
            n_blocks, pages, hashed, 0.1, 2 * hashed, requested_lanes
        )
        last_round_by_page, visited_tiles = {}, set()
        for step, slot in product(
            range(2 * hashed, geometry.epoch_steps), range(geometry.slots)
        ):
            if hashed or 0 <= step % geometry.stratum_steps - slot % pages < pages:
                round_no = geometry.round_of(step, slot)
                item_page = geometry.item_page(step, slot)
                item_lane = geometry.lanes.item_page(round_no, geometry.lane_of(slot))
                assert item_lane == geometry.lane_of(item_page)
                assert (
                    round_no in geometry.rounds_of(step)
                    and round_no < geometry.epoch_rounds
                )
                for page in ("user", slot), ("item", item_page):
                    assert last_round_by_page.get(page, 0) <= round_no
                    last_round_by_page[page] = round_no
                visited_tiles.add((slot, item_page))
        assert len(visited_tiles) == geometry.slots**2


@pytest.mark.parametrize("grid", ["hashed", "ordered"])
def test_results_are_identical_across_lane_counts_and_after_resume(
    spark, ratings, grid, monkeypatch, tmp_path
):
    settings = Settings(3, epochs=2, num_blocks=5, grid=grid)
    monkeypatch.setattr(grids, "parallelism", lambda _: 5)
    baseline = factorize(ratings, settings)
    monkeypatch.setattr(grids, "parallelism", lambda _: 2)
    assert build_grid(ratings, settings, Scratch(spark)).geometry.lanes.slots == 2
    start_resumable_training(ratings, settings, str(tmp_path), max_strata=2)
    resumed = resume_training(spark, settings, str(tmp_path))
    assert_same_vectors(
        collect_vector_dict(resumed.model), collect_vector_dict(baseline.model), 0
    )
    assert collect_sorted_rows(resumed.history) == collect_sorted_rows(baseline.history)
