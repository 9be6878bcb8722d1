"""Compare streaming jobs with batch results, restarting the jobs between input batches."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from rankloom import Settings, streaming
from rankloom.operators import adaptation
from rankloom.queries.dataset import load_saved_model
from rankloom.session import create_local_df
from rankloom.sources.tables import SCHEMAS
from rankloom.sources.versions import VersionedFolder
from rankloom.streaming import job as stream_job
from tests import brute_force
from tests.support import (
    assert_same_vectors,
    make_factors_df,
    make_model,
    collect_sorted_rows,
    session_settings,
    collect_vector_dict,
    write_files,
)

JAN_1, JAN_2, JAN_5 = (datetime(2024, 1, day, 12) for day in (1, 2, 5))


class FileStreamHarness:
    """Write rows to a file source and process them with a new job instance on each run."""

    def __init__(self, spark, base_dir, table_name, job_class, *arguments):
        self.spark = spark
        self.inbox = f"{base_dir}/inbox"
        self.table = table_name
        self.new_job = lambda: job_class(spark, f"{base_dir}/job", *arguments)

    def deliver(self, rows):
        df = create_local_df(self.spark, rows, SCHEMAS[self.table])
        df.coalesce(1).write.mode("append").parquet(self.inbox)

    def run(self):
        stream_df = streaming.read_file_stream(
            self.spark, self.inbox, self.table, files_per_batch=1
        )
        self.new_job().catch_up(stream_df)
        return self.new_job()

    def take(self, *batches):
        for rows in batches:
            self.deliver(rows)
            self.run()
        return self.new_job()


def make_rating_row(user_id, item_id, rating, rated_at=JAN_1, received_at=JAN_1):
    return user_id, item_id, rating, rated_at, received_at


def split_by_arrival_order(data_dir):
    rows = [tuple(row.values()) for row in brute_force.read_rows(data_dir, "ratings")]
    rows.sort(key=lambda row: row[-1])
    batch_size = len(rows) // 3
    return rows[:batch_size], rows[batch_size:-batch_size], rows[-batch_size:]


def test_each_line_is_loaded_or_quarantined_once(spark, tmp_path):
    job = FileStreamHarness(
        spark, tmp_path, "rating_lines", streaming.TriplesLoader
    ).take([("a", 1, "1,2,3"), ("a", 2, "")], [("b", 1, "1,2,3"), ("b", 2, "1,2,x ")])
    assert collect_sorted_rows(job.read()) == [("a", 1, 1, 2, 3.0), ("b", 1, 1, 2, 3.0)]
    assert collect_sorted_rows(job.read("quarantine")) == [
        ("a", 2, "", "blank"),
        ("b", 2, "1,2,x", "number"),
    ]


def test_text_files_are_loaded_incrementally(spark, tmp_path):
    job = streaming.TriplesLoader(spark, f"{tmp_path}/job")
    for files in ({"a 1.csv": "1,2,3\r\n\n4,5,6\n"}, {"b.csv": "7,8,9"}):
        write_files(tmp_path / "inbox", files)
        job.catch_up(streaming.read_line_stream(spark, f"{tmp_path}/inbox"))
    loaded = [
        (path.rpartition("/")[2], *rest)
        for path, *rest in collect_sorted_rows(job.read())
    ]
    assert loaded == [
        ("a 1.csv", 1, 1, 2, 3),
        ("a 1.csv", 3, 4, 5, 6),
        ("b.csv", 1, 7, 8, 9),
    ]
    assert collect_sorted_rows(job.read("quarantine").drop("file_name")) == [
        (2, "", "blank")
    ]


def test_large_text_file_is_split_across_partitions(spark, tmp_path, monkeypatch):
    write_files(tmp_path, {"inbox/a.csv": "".join(f"{n},1,3\n" for n in range(1, 201))})
    job = streaming.TriplesLoader(spark, f"{tmp_path}/job")
    partition_counts = []
    original_process = job.process

    def counting_process(batch_df, scratch):
        partition_counts.append(
            batch_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_process(batch_df, scratch)

    monkeypatch.setattr(job, "process", counting_process)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        job.catch_up(streaming.read_line_stream(spark, f"{tmp_path}/inbox"))
    assert collect_sorted_rows(job.read().select("line_no", "user_id")) == [
        (n, n) for n in range(1, 201)
    ]
    assert partition_counts == [4]


@pytest.mark.parametrize("committed", [False, True])
def test_exactly_once_processing_with_crash_before_or_after_commit(
    spark, tmp_path, monkeypatch, committed
):
    harness = FileStreamHarness(spark, tmp_path, "ratings", streaming.RatingCounts)
    harness.take([make_rating_row(1, 7, 3.0), make_rating_row(None, 7, 3.0)])
    harness.deliver([make_rating_row(2, 7, 0.0, None)])
    original_commit = VersionedFolder.commit

    def failing_commit(folder, manifest):
        if committed:
            original_commit(folder, manifest)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "commit", failing_commit)
        harness.run()
    counts_df = harness.take([make_rating_row(1, 7, 5.0)]).read()
    assert collect_sorted_rows(counts_df) == [
        ("item", 7, 3),
        ("user", 1, 2),
        ("user", 2, 1),
    ]
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_late_rows_are_counted_without_overwriting_newer_ratings(spark, tmp_path):
    job = FileStreamHarness(spark, tmp_path, "ratings", streaming.CellMerger).take(
        [
            make_rating_row(1, 1, 2.0, JAN_2, JAN_2),
            make_rating_row(1, 2, 5.0),
            make_rating_row(1, 3, 4.0, None),
        ],
        [
            make_rating_row(1, 1, 5.0, JAN_1, JAN_5),
            make_rating_row(1, 2, 1.0, JAN_1, JAN_2),
            make_rating_row(1, 3, 3.0, None),
        ],
        [make_rating_row(1, 1, 4.0, None, JAN_5)],
    )
    cells_df = job.read().select("item_id", "n", "rating_sum", "latest_rating")
    assert collect_sorted_rows(cells_df) == [
        (1, 3, 11.0, 2.0),
        (2, 2, 6.0, 1.0),
        (3, 2, 7.0, 4.0),
    ]


def test_parts_are_compacted_and_cleaned_up_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_job, "PARTS_PER_MERGE", 2)
    job = streaming.CellMerger(spark, str(tmp_path))
    batch_df = create_local_df(spark, [make_rating_row(1, 1, 2.0)], SCHEMAS["ratings"])
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6, 6, 7, 8, 9, 10):
        job.apply(batch_df, batch_id)
    assert collect_sorted_rows(job.read().select("n", "rating_sum")) == [(11, 22.0)]
    assert len(list(tmp_path.glob("cells-*"))) <= 5


def test_deduplicates_requests_including_late_retries(spark, tmp_path):
    model = make_model(spark, {1: [1, 2]}, {1: [3, 4]})
    retried_request = (10, 1, 1, JAN_1)
    job = FileStreamHarness(
        spark, tmp_path, "score_requests", streaming.RequestScorer, model
    ).take(
        [retried_request, retried_request, (11, 1, 9, JAN_5)],
        [(12, None, 1, JAN_5)],
        [retried_request],
    )
    expected = [
        (10, 1, 1, 11.0, True),
        (11, 1, 9, 0.0, False),
        (12, None, 1, None, False),
    ]
    assert collect_sorted_rows(job.read()) == expected
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_late_rows_update_earlier_daily_aggregates(spark, tmp_path):
    model = make_model(spark, {1: [1]}, {1: [3]})
    harness = FileStreamHarness(spark, tmp_path, "ratings", streaming.DailyError, model)
    job = harness.take([make_rating_row(1, 1, 4.0, JAN_1, JAN_2)])
    assert collect_sorted_rows(job.report()) == [(date(2024, 1, 1), 1, 0, 0, 1.0)]
    job = harness.take(
        [
            make_rating_row(1, 1, 0.0, JAN_1, JAN_5),
            make_rating_row(2, 1, 5.0, None, JAN_5),
        ]
    )
    expected = [(date(2024, 1, 1), 2, 0, 1, 5.0), (date(2024, 1, 5), 1, 1, 0, None)]
    assert collect_sorted_rows(job.report()) == expected


def test_latest_valid_update_is_served(spark, tmp_path):
    saved_df = make_factors_df(spark, {1: [1], 2: [2], 3: []})
    job = FileStreamHarness(
        spark, tmp_path, "user_updates", streaming.ServedVectors, "user", saved_df, 1
    ).take(
        [(1, 5, [5.0]), (4, 1, [4.0])], [(1, 4, [4.0]), (1, 5, [5.0]), (4, 9, [None])]
    )
    assert collect_sorted_rows(job.served()) == [
        (1, [5.0], 5),
        (2, [2.0], None),
        (4, [4.0], 1),
    ]
    assert collect_sorted_rows(job.read("quarantine")) == [(4, 9, [None], "not_finite")]


def adapt_in_three_batches(spark, data_dir, base_dir):
    job_args = load_saved_model(spark, data_dir), Settings(beta=0.6, reg=0.1)
    job = FileStreamHarness(
        spark, base_dir, "ratings", streaming.UserAdapter, *job_args
    ).take(*split_by_arrival_order(data_dir))
    rows = brute_force.read_valid_ratings(data_dir)
    saved_vectors = brute_force.load_saved_vectors(data_dir)
    expected, counts = brute_force.adapt_users(rows, saved_vectors)
    adapted = job.vectors().collect()
    assert_same_vectors({("user", row.id): row.factors for row in adapted}, expected)
    assert sorted((("user", row.id), row.n_applied) for row in adapted) == sorted(
        counts.items()
    )


def test_user_adapter_applies_ratings_in_order(spark, small_dir, tmp_path):
    adapt_in_three_batches(spark, small_dir, tmp_path)


def test_user_adapter_handles_hot_key_and_tied_timestamps_across_batches(
    spark, odd_dir, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(adaptation, "MIN_SEGMENT_RATINGS", 25)
    monkeypatch.setattr("rankloom.streaming.learning.HOT_USER_RATINGS", 7)
    first_batch, second_batch, _ = split_by_arrival_order(odd_dir)
    assert first_batch[-1][-1] == second_batch[0][-1]
    adapt_in_three_batches(spark, odd_dir, tmp_path)


def test_online_training_learns_from_every_rating(spark, small_dir, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, "ratings", streaming.OnlineTrainer, Settings()
    )
    job = harness.take(
        [make_rating_row(None, 1, 3.0)], *split_by_arrival_order(small_dir)
    )
    ratings = brute_force.to_triples(brute_force.read_valid_ratings(small_dir))
    rows = {(row.side, row.id): row for row in job.model().stacked().collect()}
    initial_vectors = {key: np.array(row.start) for key, row in rows.items()}
    assert job.counter("clock") == len(ratings)
    assert {key: row.n for key, row in rows.items()} == brute_force.count_ratings_by_id(
        ratings
    )
    assert all(row.factors != row.start for row in rows.values())
    assert (
        brute_force.mse(ratings, collect_vector_dict(job.model()))
        < brute_force.mse(ratings, initial_vectors) / 2
    )


def test_online_training_preserves_state_across_restarts(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, "ratings", streaming.OnlineTrainer, Settings(rank=2)
    )
    model = harness.take(
        [make_rating_row(1, 1, 4.0)], [make_rating_row(1, 1, 2.0)]
    ).model()
    w = np.array(model.users.first().start)
    h = np.array(model.items.first().start)
    for n, rating in ((1, 4.0), (2, 2.0)):
        step_size = 2 * (99 + n) ** -0.5
        error = rating - w @ h
        w, h = w + step_size * (error * h - 0.1 * w / n), h + step_size * (
            error * w - 0.1 * h / n
        )
    assert_same_vectors(collect_vector_dict(model), {("user", 1): w, ("item", 1): h})
