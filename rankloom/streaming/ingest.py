"""Streaming jobs that ingest ratings. They never drop late data and use no state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.text import decode_path
from rankloom.operators.matrix import id_counts, valid_ratings
from rankloom.sources.lines import number_lines, split_offsets, store_lines
from rankloom.sources.rating_files import check_triples
from rankloom.sources.storage import Scratch
from rankloom.streaming.job import BatchChanges, StreamJob, StateTable


def _parse_and_validate_lines(batch: DataFrame, scratch: Scratch) -> DataFrame:
    """Parse and validate ``rating_lines`` rows or text stream lines, adding missing line numbers."""
    if "line_no" in batch.columns:
        return scratch.keep(check_triples(batch))
    parsed = store_lines(batch, check_triples, scratch)
    source_file = F.col("source_file")
    numbered = number_lines(parsed, scratch.keep(split_offsets(parsed, source_file)))
    return numbered.withColumn("file_name", decode_path(source_file))


class TriplesLoader(StreamJob):
    """Appends valid incoming lines to ``ratings`` and malformed ones to ``quarantine``."""

    tables = {
        "ratings": StateTable(
            "file_name string, line_no bigint, user_id bigint, item_id bigint, rating double"
        ),
        "quarantine": StateTable(
            "file_name string, line_no bigint, line_text string, reason string"
        ),
    }

    def process(self, batch: DataFrame, scratch: Scratch) -> BatchChanges:
        parsed = _parse_and_validate_lines(batch, scratch)
        key_cols = ("file_name", "line_no")
        valid = parsed.filter("reason IS NULL")
        invalid = parsed.filter("reason IS NOT NULL")
        return BatchChanges(
            {
                "ratings": valid.selectExpr(
                    *key_cols, "user_id", "item_id", "double(rating) rating"
                ),
                "quarantine": invalid.select(*key_cols, "line_text", "reason"),
            }
        )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("side", "id").agg(F.sum("n").alias("n"))


class RatingCounts(StreamJob):
    """Maintains rating counts per user and per item. Each batch writes only its own counts."""

    tables = {"counts": StateTable("side string, id bigint, n bigint", _sum_counts)}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_ratings(stream)

    def process(self, batch: DataFrame, scratch: Scratch) -> BatchChanges:
        return BatchChanges({"counts": id_counts(batch)})


def _merge_rating_aggregates(cells: DataFrame) -> DataFrame:
    # In struct comparisons, null sorts before any timestamp.
    return (
        cells.groupBy("user_id", "item_id")
        .agg(
            F.sum("n").alias("n"),
            F.sum("rating_sum").alias("rating_sum"),
            F.expr("max(struct(rated_at, received_at, latest_rating)) AS latest"),
        )
        .select("user_id", "item_id", "n", "rating_sum", "latest.*")
    )


class CellMerger(StreamJob):
    """Maintains the rating count, rating sum and latest rating for each (user, item) pair.

    The latest rating is chosen by ``rated_at``, then ``received_at``, then the higher rating, so
    a late-arriving row is counted but never overwrites a newer rating.
    """

    tables = {
        "cells": StateTable(
            "user_id bigint, item_id bigint, n bigint, rating_sum double,"
            " rated_at timestamp_ntz, received_at timestamp_ntz, latest_rating double",
            _merge_rating_aggregates,
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_ratings(stream)

    def process(self, batch: DataFrame, scratch: Scratch) -> BatchChanges:
        partials = batch.selectExpr(
            "*", "1L AS n", "rating AS rating_sum", "rating AS latest_rating"
        )
        return BatchChanges({"cells": _merge_rating_aggregates(partials)})
