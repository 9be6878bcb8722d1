"""Predefined jobs and reports over a dataset directory.

Every query takes a Spark session and the directory containing the tables defined in
:mod:`rankloom.sources.tables`, and returns a DataFrame. Queries that write tables take an optional
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed exactly, the query is followed by a constant with the equivalent
DuckDB SQL. The tests compare the two results.
"""
