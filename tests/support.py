"""Shared test helpers for locating datasets, querying them with DuckDB and comparing tables."""

import os
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa

from rankloom.model import Model
from rankloom.session import create_local_df
from rankloom.sources.tables import SCHEMAS, table_path

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
FACTORS_SCHEMA = "id bigint, factors array<double>"


def dataset_path(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert equal column names, types and rows (in any order), with a tolerance for floats."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                tolerance,
                tolerance,
                True,
                name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_factors_df(spark, vectors):
    rows = [
        (key, [float(value) for value in vector]) for key, vector in vectors.items()
    ]
    return create_local_df(spark, rows, FACTORS_SCHEMA)


def make_model(spark, user_vectors, item_vectors):
    rank = len(next(iter({**user_vectors, **item_vectors}.values())))
    return Model(
        make_factors_df(spark, user_vectors), make_factors_df(spark, item_vectors), rank
    )


def collect_vector_dict(source):
    """Collect a model or a stacked factors DataFrame into ``{(side, id): vector}``."""
    stacked_df = source.stacked() if isinstance(source, Model) else source
    rows = stacked_df.collect()
    vectors = {(row.side, row.id): np.array(row.factors) for row in rows}
    assert len(vectors) == len(rows)
    return vectors


def assert_same_vectors(actual, expected, tolerance=1e-10):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), tolerance, tolerance
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


def read_part_files(folder):
    """Return the text of a folder's part files, concatenated in filename order."""
    return "".join(part_file.read_text() for part_file in sorted(folder.glob("part-*")))
