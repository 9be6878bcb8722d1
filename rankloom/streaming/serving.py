"""Streaming jobs for model serving: request scoring, error monitoring and vector updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.vectors import is_valid_vector
from rankloom.model import Model
from rankloom.operators.factors import (
    newest_vectors,
    find_invalid_vectors,
    upsert_factors,
)
from rankloom.operators.joins import HotKeys
from rankloom.operators.matrix import valid_ratings
from rankloom.operators.scoring import predict, residuals
from rankloom.sources.storage import Scratch
from rankloom.streaming.job import BatchChanges, StreamJob, StateTable

LATE_AFTER_HOURS = 24


class RequestScorer(StreamJob):
    """Scores each ``request_id`` once. Predicts 0 for an unknown user or item, null for a null one.

    Retries can arrive at any time, so each batch is deduplicated against the ``answers`` table.
    This avoids the memory cost of streaming state.
    """

    tables = {
        "answers": StateTable(
            "request_id bigint, user_id bigint, item_id bigint, prediction double, is_known boolean"
        )
    }

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        self._model = model

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", "user_id", "item_id")

    def process(self, batch: DataFrame, scratch: Scratch) -> BatchChanges:
        requests = scratch.keep(batch.dropDuplicates(["request_id"]))
        already_scored = self.read(matching=requests.select("request_id"))
        new_requests = requests.join(already_scored, "request_id", "left_anti")
        prediction = F.expr("if(user_id IS NULL OR item_id IS NULL, NULL, prediction)")
        scored = predict(new_requests, self._model, hot=HotKeys(requests))
        return BatchChanges({"answers": scored.withColumn("prediction", prediction)})


def _sum_by_day(rows: DataFrame) -> DataFrame:
    metrics = ("n", "n_unknown", "n_late", "squared_error")
    return rows.groupBy("rated_on").agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    )


class DailyError(StreamJob):
    """Tracks daily model error and unknown-ID counts. Late rows update their event date's totals.

    The event date comes from ``rated_at``, falling back to ``received_at`` if that is null.
    """

    tables = {
        "days": StateTable(
            "rated_on date, n bigint, n_unknown bigint, n_late bigint, squared_error double",
            _sum_by_day,
        )
    }

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        self._model = model

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_ratings(stream)

    def process(self, batch: DataFrame, scratch: Scratch) -> BatchChanges:
        row_metrics = residuals(batch, self._model).selectExpr(
            "date(coalesce(rated_at, received_at)) AS rated_on",
            "1 AS n",
            "int(NOT is_known) AS n_unknown",
            f"if(received_at > rated_at + INTERVAL {LATE_AFTER_HOURS} HOURS, 1, 0) AS n_late",
            "if(is_known, squared_error, 0) AS squared_error",
        )
        return BatchChanges({"days": _sum_by_day(row_metrics)})

    def report(self) -> DataFrame:
        """Return daily total, unknown-ID and late row counts, and ``mse`` over known-ID rows."""
        mse = F.expr("try_divide(squared_error, n - n_unknown)")
        return self.read().withColumn("mse", mse).drop("squared_error")


class ServedVectors(StreamJob):
    """Upserts user or item vectors from a stream that may contain late or duplicate updates.

    The job starts from a copy of the ``saved`` vectors. The update with the highest ``round_no``
    takes precedence, and invalid updates are written to ``quarantine``.
    """

    tables = {
        "updates": StateTable(
            "id bigint, factors array<double>, round_no bigint", newest_vectors
        ),
        "saved": StateTable("id bigint, factors array<double>"),
        "quarantine": StateTable(
            "id bigint, round_no bigint, factors array<double>, reason string"
        ),
    }

    def __init__(
        self, spark: SparkSession, folder: str, side: str, saved: DataFrame, rank: int
    ):
        super().__init__(spark, folder)
        self._side = side
        self._saved = saved
        self._rank = rank

    def initial_rows(self) -> dict[str, DataFrame]:
        return {"saved": self._saved.filter(is_valid_vector("factors", self._rank))}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumnRenamed(f"{self._side}_id", "id")

    def process(self, batch: DataFrame, scratch: Scratch) -> BatchChanges:
        return BatchChanges(
            {
                "updates": newest_vectors(
                    batch.filter(is_valid_vector("factors", self._rank))
                ),
                "quarantine": find_invalid_vectors(batch, self._rank),
            }
        )

    def served(self) -> DataFrame:
        """Return each ID's current vector and ``round_no``, which is null if never updated."""
        tables = self.snapshot()
        saved = tables["saved"].selectExpr("*", "bigint(NULL) AS round_no")
        return upsert_factors(saved, tables["updates"])
