"""Tests for scratch space, versioned folders and the model store."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from rankloom import Model, ModelStore, load_model, save_model
from rankloom.plans.publishing import merge_updates, promote_if_better
from rankloom.session import create_local_df
from rankloom.sources.storage import FileSystem, Scratch, new_output_path
from rankloom.sources.versions import VersionedFolder
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_vectors,
    make_model,
    collect_sorted_rows,
    collect_vector_dict,
)

UPDATES_SCHEMA = "side string, id bigint, round_no bigint, factors array<double>"


@pytest.fixture
def model(spark):
    return make_model(spark, {1: [1], 2: [2]}, {1: [3]})


@pytest.mark.parametrize(
    "settings, root", [({"spark.checkpoint.dir": "hdfs:///a/"}, "a"), ({}, "b")]
)
def test_scratch_space_uses_shared_storage(settings, root):
    fake_session = SimpleNamespace(
        conf=settings | {"spark.sql.warehouse.dir": "hdfs:///b"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    assert new_output_path(fake_session, "run").startswith(
        f"hdfs:///{root}/rankloom-run-"
    )


def test_scratch_space_is_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        [file] = scratch.keep(spark.range(3).coalesce(1)).inputFiles()
        assert FileSystem(spark).exists(file)
    assert not FileSystem(spark).exists(file)


def test_writer_discards_only_its_own_tables(spark, tmp_path):
    writer = VersionedFolder(spark, str(tmp_path))
    table_name = writer.write(spark.range(1), "numbers")
    VersionedFolder(spark, str(tmp_path)).discard(table_name, "..")
    assert (tmp_path / table_name).exists()
    writer.discard(table_name)
    assert not (tmp_path / table_name).exists()


def test_conflicting_commit_fails(spark, tmp_path):
    first_writer, second_writer = (
        VersionedFolder(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.commit({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit({"by": "second"})
    assert VersionedFolder(spark, str(tmp_path)).manifest == {"by": "first"}


def test_reader_finds_latest_commit(spark, tmp_path):
    writer, reader = (VersionedFolder(spark, str(tmp_path)) for _ in range(2))
    for version in range(1, 20):
        writer.commit({"number": version})
        assert VersionedFolder(spark, str(tmp_path)).manifest == {"number": version}
    reader.refresh()
    assert (reader.version, reader.manifest) == (19, {"number": 19})


def test_save_model_round_trips_and_rejects_overwrite(spark, tmp_path, model):
    save_model(model, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(make_model(spark, {5: [5]}, {5: [5]}), str(tmp_path))
    assert_same_vectors(
        collect_vector_dict(load_model(spark, str(tmp_path), 1)),
        collect_vector_dict(model),
    )


def test_publish_is_atomic(spark, tmp_path, model):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.current()
    store.publish(model)
    failing_df = model.items.filter("raise_error('disk full') IS NULL")
    with pytest.raises(Exception, match="disk full"):
        store.publish(Model(model.users.limit(1), failing_df, 1))
    assert_same_vectors(
        collect_vector_dict(ModelStore(spark, str(tmp_path)).current()),
        collect_vector_dict(model),
    )


def test_merge_updates_is_idempotent(spark, tmp_path, model):
    store = ModelStore(spark, str(tmp_path))
    store.publish(model)
    newer_df = create_local_df(
        spark, [("user", 1, 7, [7.0]), ("item", 4, 2, [4.0])], UPDATES_SCHEMA
    )
    older_df = create_local_df(spark, [("user", 1, 6, [6.0])], UPDATES_SCHEMA)
    merged = [
        collect_sorted_rows(merge_updates(store, df).stacked())
        for df in (newer_df, older_df, newer_df)
    ]
    assert merged[0] == merged[1] == merged[2]
    assert [row[2:] for row in merged[0]] == [
        ([3.0], None),
        ([4.0], 2),
        ([7.0], 7),
        ([2.0], None),
    ]


@pytest.mark.parametrize(
    "value, winner, served", [(1.5, "updated", 1.5), (3.0, "saved", 1.0)]
)
def test_updates_are_promoted_only_if_strictly_better(
    spark, tmp_path, model, value, winner, served
):
    ratings_df = create_local_df(spark, [(1, 1, 6.0)], RATINGS_SCHEMA)
    store = ModelStore(spark, str(tmp_path))
    updates_df = create_local_df(spark, [("user", 1, 1, [value])], UPDATES_SCHEMA)
    report_df = promote_if_better(ratings_df, model, updates_df, store)
    assert [row.model_name for row in report_df.collect() if row.published] == [winner]
    assert collect_vector_dict(store.current())["user", 1] == [served]
