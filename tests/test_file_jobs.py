"""Tests for file-based training and evaluation jobs, through the library API and the CLI."""

import io
import json

import numpy as np
import pytest

from rankloom import cli, evaluate_files, factorize_files, train_and_evaluate_files
from tests import brute_force
from tests.support import read_part_files, collect_sorted_rows, write_files

TRIPLES = "1,1,5\n1,2,3\n2,1,4\n2,4,1\n4,2,2\n4,4,5\n"
USER_MATRIX = "0.5,0.25\n0.1,0.9\n0,0\n0.7,0.3\n"
ITEM_MATRIX = "2.000000000000000111e-01,0.6,0,0.9\n0.8,0.4,0,0.1\n"


@pytest.fixture
def paths(tmp_path):
    return [f"{tmp_path}/{name}" for name in ("v", "w", "h")]


def read_matrix(folder):
    return np.loadtxt(io.StringIO(read_part_files(folder)), delimiter=",", ndmin=2)


def test_evaluation_matches_hand_computed_metrics(spark, tmp_path, paths):
    write_files(
        tmp_path, {"v": TRIPLES + "9,1,3\n\n", "w": USER_MATRIX, "h": ITEM_MATRIX}
    )
    metrics = evaluate_files(spark, *paths).first()
    assert tuple(metrics) == pytest.approx((6, 1, 1, 10.1862, 10.1862))


def test_duplicate_pairs_are_scored_both_summed_and_individually(
    spark, tmp_path, paths
):
    write_files(tmp_path, {"v": "1,1,2\n1,1,3\n", "w": "1.0\n", "h": "1.0\n"})
    assert collect_sorted_rows(evaluate_files(spark, *paths)) == [(2, 0, 0, 16.0, 2.5)]


def test_mostly_malformed_user_file_leaves_ratings_unscored_without_failing(
    spark, tmp_path
):
    # Synthetic corruption: two truncated lines and a byte order mark at the start of the file.
    user_factors_csv = "\ufeff1,1\n1\n1,2\n1\n"
    write_files(
        tmp_path,
        {"v": "1,1,4\n2,1,4\n3,1,4\n4,1,4\n", "_w": user_factors_csv, "h": "1\n1\n"},
    )
    metrics_df = evaluate_files(
        spark, *(f"{tmp_path}/{name}" for name in ("v", "_w", "h"))
    )
    assert collect_sorted_rows(metrics_df) == [(1, 3, 0, 1.0, 1.0)]


def test_rejects_factor_files_with_mismatched_ranks(spark, tmp_path, paths):
    write_files(
        tmp_path, {"v": TRIPLES, "w": USER_MATRIX, "h": ITEM_MATRIX + "1,1,1,1\n"}
    )
    with pytest.raises(ValueError, match="rank 2.*rank 3"):
        evaluate_files(spark, *paths)


def test_metrics_match_values_recomputed_from_output_files(
    spark, small_dir, tmp_path, paths
):
    lines = [
        row["line_text"] for row in brute_force.read_rows(small_dir, "rating_lines")
    ]
    write_files(tmp_path, {"v": "\n".join([*lines, "0,1,3\n"])})
    metrics = train_and_evaluate_files(spark, 10, 2, 5, 0.5, 0.1, *paths).first()

    rejected_rows = brute_force.read_rows(tmp_path / "w.report", "quarantine")
    rejection_reasons = {row["line_no"]: row["reason"] for row in rejected_rows}
    assert rejection_reasons[len(lines) + 1] == "id"
    valid_rows = [
        line.split(",")[:3]
        for line_no, line in enumerate(lines, 1)
        if line_no not in rejection_reasons
    ]
    user_ids, item_ids, ratings = np.array(
        [[int(field) for field in row] for row in valid_rows]
    ).T
    w = read_matrix(tmp_path / "w")
    h = read_matrix(tmp_path / "h")
    summed_ratings = np.zeros((user_ids.max(), item_ids.max()))
    np.add.at(summed_ratings, (user_ids - 1, item_ids - 1), ratings)

    assert metrics[:4] == (len(valid_rows), user_ids.max(), item_ids.max(), 10)
    assert metrics.mse == pytest.approx(
        np.mean((summed_ratings - w @ h)[user_ids - 1, item_ids - 1] ** 2)
    )
    assert metrics.mse_each == pytest.approx(
        np.mean((ratings - (w @ h)[user_ids - 1, item_ids - 1]) ** 2)
    )
    assert metrics.mse_each < ratings.var()
    assert set(np.flatnonzero(w.any(axis=1)) + 1) == set(user_ids)
    assert len(brute_force.read_rows(tmp_path / "w.report", "history")) == 5


def test_both_input_layouts_train_the_same_model(spark, tmp_path):
    item_files = {f"items/mv_{item}.txt": f"{item}:\n" for item in "124"}
    for user, item, rating in (line.split(",") for line in TRIPLES.split()):
        item_files[f"items/mv_{item}.txt"] += f"{user},{rating}\n"
    write_files(tmp_path, {"triples": TRIPLES, **item_files})
    for source in ("triples", "items"):
        path = f"{tmp_path}/{source}"
        factorize_files(spark, 2, 2, 1, 0.5, 0.1, path, f"{path}.w", f"{path}.h")
    for matrix in "wh":
        distinct_outputs = {
            read_part_files(tmp_path / f"{source}.{matrix}")
            for source in ("triples", "items")
        }
        assert len(distinct_outputs) == 1


@pytest.mark.parametrize("text, error", [("user,item,rating\n", ValueError)])
def test_failed_training_leaves_no_output(spark, tmp_path, paths, text, error):
    write_files(tmp_path, {"v": text})
    with pytest.raises(error):
        train_and_evaluate_files(spark, 2, 1, 1, 0.5, 0.1, *paths)
    assert [path.name for path in tmp_path.iterdir()] == ["v"]


def test_rejects_existing_output_paths_before_training(spark, tmp_path, paths):
    write_files(tmp_path, {"v": TRIPLES, "h": "mine"})
    with pytest.raises(FileExistsError):
        factorize_files(spark, 2, 2, 1, 0.5, 0.1, *paths)
    assert (tmp_path / "h").read_text() == "mine"


def test_cli_trains_and_evaluates(spark, tmp_path, paths, capsys):
    write_files(tmp_path, {"v": TRIPLES})
    cli.main(
        [
            "train",
            "2",
            "auto",
            "9",
            "0.5",
            "0.1",
            *paths,
            "--tol",
            "100",
            "--grid",
            "ordered",
        ]
    )
    cli.main(["evaluate", *paths])
    *epochs, metrics = map(json.loads, capsys.readouterr().out.splitlines())
    assert [(epoch["epoch_no"], epoch["converged"]) for epoch in epochs] == [
        (1, False),
        (2, True),
    ]
    assert metrics["n_scored"] == 6 and metrics["mse"] < epochs[0]["loss"] / 6


def test_cli_exits_with_error_message_on_invalid_rank(spark, paths, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["train-evaluate", "0", "2", "1", "0.5", "0.1", *paths])
    assert exc_info.value.code == 1 and "rank must be" in capsys.readouterr().err
