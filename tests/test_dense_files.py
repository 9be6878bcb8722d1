"""Tests for dense factor files, checked as raw text so the reader cannot mask writer bugs."""

import io

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from rankloom.plans.interchange import export_factors, import_factors
from rankloom.session import create_local_df
from rankloom.sources import dense_files
from tests.support import (
    FACTORS_SCHEMA,
    make_factors_df,
    read_part_files,
    collect_sorted_rows,
    session_settings,
    write_files,
)

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.files.openCostInBytes": "1",
}


def test_writers_zero_fill_id_gaps_and_skip_id_zero(spark, tmp_path):
    factors_df = make_factors_df(
        spark, {4: [0.7, 0.3], 0: [9, 9], 1: [0.5, 0.25], 2: [0.1, 0.9]}
    )
    dense_files.write_user_factors_csv(factors_df, 2, f"{tmp_path}/w")
    dense_files.write_item_factors_csv(factors_df, 2, f"{tmp_path}/h")
    assert read_part_files(tmp_path / "w") == "0.5,0.25\n0.1,0.9\n0.0,0.0\n0.7,0.3\n"
    assert read_part_files(tmp_path / "h") == "0.5,0.1,0.0,0.7\n0.25,0.9,0.0,0.3\n"


@pytest.mark.parametrize("side", ["user", "item"])
@pytest.mark.parametrize("n_ids, rank", [(9000, 3), (40, 1), (1, 4)])
def test_multipart_round_trip_is_lossless(
    spark, tmp_path, monkeypatch, side, n_ids, rank
):
    monkeypatch.setattr(dense_files, "MAX_PIECE_VALUES", 2000)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(n_ids, rank)) * 10.0 ** rng.integers(
        -30, 30, (n_ids, rank)
    )
    matrix[1:-1:7] = 0
    factors_df = make_factors_df(
        spark, {key: row for key, row in enumerate(matrix, 1) if row.any()}
    )
    export_factors(
        factors_df.repartition(3), side, rank, f"{tmp_path}/file", str(tmp_path)
    )

    exported_matrix = np.loadtxt(
        io.StringIO(read_part_files(tmp_path / "file")), delimiter=",", ndmin=2
    )
    assert np.array_equal(exported_matrix, matrix if side == "user" else matrix.T)
    imported_rows = collect_sorted_rows(
        import_factors(spark, side, f"{tmp_path}/file", str(tmp_path))
    )
    assert imported_rows == [
        (key, list(row), not row.any()) for key, row in enumerate(matrix, 1)
    ]


@pytest.mark.parametrize("side", ["user", "item"])
def test_imports_single_file_split_across_tasks(spark, tmp_path, side):
    matrix = np.random.default_rng(2).random((150, 3))
    np.savetxt(
        tmp_path / "file.csv", matrix if side == "user" else matrix.T, delimiter=","
    )
    with session_settings(spark, TINY_SPLITS_CONF):
        factors_df = import_factors(spark, side, f"{tmp_path}/file.csv", str(tmp_path))
    assert np.array_equal([row[1] for row in collect_sorted_rows(factors_df)], matrix)


# The malformed values in these files are synthetic.
@pytest.mark.parametrize(
    "side, text",
    [
        ("user", "1,\n 0.5 ,2e-1\r\nnan,1\n0,0e+00\n3\n"),
        ("item", "1, 0.5 ,nan,0,3\r\n,2e-1,1,0e+00\r\n\n"),
    ],
)
def test_malformed_vectors_are_quarantined_without_shifting_ids(
    spark, tmp_path, side, text
):
    write_files(tmp_path, {"file.csv": text})
    factors_df = import_factors(spark, side, f"{tmp_path}/file.csv", str(tmp_path))
    assert collect_sorted_rows(factors_df) == [
        (2, [0.5, 0.2], False),
        (4, [0.0, 0.0], True),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/{side}_quarantine.parquet")
    assert [row[0] for row in collect_sorted_rows(quarantine_df)] == [1, 3, 5]


def test_export_reports_excluded_rows(spark, tmp_path):
    rows = [(0, [1.0]), (1, [2.0]), (2, None), (3, [float("nan")])]
    export_factors(
        create_local_df(spark, rows, FACTORS_SCHEMA),
        "user",
        1,
        f"{tmp_path}/w",
        str(tmp_path),
    )
    report_df = spark.read.parquet(f"{tmp_path}/user_left_out.parquet").select(
        "id", "reason"
    )
    assert collect_sorted_rows(report_df) == [
        (0, "id_below_1"),
        (2, "wrong_rank"),
        (3, "not_finite"),
    ]
    assert read_part_files(tmp_path / "w") == "2.0\n"


@pytest.mark.parametrize(
    "write", [dense_files.write_user_factors_csv, dense_files.write_item_factors_csv]
)
def test_writers_reject_existing_paths_and_oversized_ids(spark, tmp_path, write):
    write_files(tmp_path, {"taken/keep.txt": "mine"})
    with pytest.raises(AnalysisException, match="already exists"):
        write(make_factors_df(spark, {1: [1]}), 1, f"{tmp_path}/taken")
    assert [path.name for path in (tmp_path / "taken").iterdir()] == ["keep.txt"]
    with pytest.raises(ValueError, match="too large"):
        write(make_factors_df(spark, {2**62: [1]}), 1, f"{tmp_path}/new")


def test_item_reader_rejects_user_factor_file(spark, tmp_path):
    write_files(tmp_path, {"w.csv": "1,2\n" * (dense_files.MAX_RANK + 1)})
    with pytest.raises(ValueError, match="user file"):
        dense_files.read_item_factors_csv(spark, f"{tmp_path}/w.csv")
