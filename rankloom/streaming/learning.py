"""Streaming jobs for online learning from incoming ratings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.vectors import uniform_vector
from rankloom.model import SIDES, Model, stack_sides
from rankloom.operators.adaptation import STATE_SCHEMA, adapt_users
from rankloom.operators.factors import init_factors
from rankloom.operators.joins import MAX_HOT_KEYS, lookup_join
from rankloom.operators.matrix import RATING_COLUMNS, valid_ratings
from rankloom.plans.runs import Progress, TrainingRun
from rankloom.plans.training import build_grid
from rankloom.settings import Settings
from rankloom.sources.storage import Scratch
from rankloom.streaming.job import BatchChanges, StreamJob, StateTable

ARRIVAL_ORDER = ("received_at", "item_id", "rating")
HOT_USER_RATINGS = 50_000


def _select_most_trained_vectors(vectors: DataFrame) -> DataFrame:
    """Return each ID's vector with the highest rating count, which must be the last column."""
    *key_cols, _, count_col = vectors.columns
    latest_factors = F.max_by("factors", count_col).alias("factors")
    return vectors.groupBy(*key_cols).agg(
        latest_factors, F.max(count_col).alias(count_col)
    )


def _aggregate_user_activity(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("n"), F.max("received_at").alias("newest")
    )


def _find_hot_users(activity: DataFrame) -> list[int]:
    """Return the top hot user IDs. Any other user has a tiny share of the batch and is not split."""
    hot_users = activity.filter(F.col("n") > HOT_USER_RATINGS).orderBy(F.desc("n"))
    return [row.id for row in hot_users.take(MAX_HOT_KEYS)]


class UserAdapter(StreamJob):
    """Applies one gradient step to a user's vector per incoming rating. Item vectors stay fixed.

    The stream should be ordered by ``received_at``. The next batch may hold more rows with the
    latest timestamp, so rows at that timestamp are buffered in ``pending`` and applied only
    provisionally on read. This makes the result independent of batch boundaries.
    """

    tables = {
        "settled": StateTable(STATE_SCHEMA, _select_most_trained_vectors),
        "pending": StateTable(
            "user_id bigint, item_id bigint, rating double, received_at timestamp_ntz",
            replaced=True,
        ),
    }

    def __init__(
        self, spark: SparkSession, folder: str, model: Model, settings: Settings
    ):
        super().__init__(spark, folder)
        self._model = model
        self._settings = replace(settings, rank=model.rank)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_ratings(stream).select(*RATING_COLUMNS, "received_at")

    def process(self, batch: DataFrame, scratch: Scratch) -> BatchChanges:
        ratings = self.read("pending").unionByName(batch)
        activity = scratch.keep(_aggregate_user_activity(ratings))
        max_received_at = activity.selectExpr("string(max(newest))").first()[0]
        is_latest = F.col("received_at") == F.lit(max_received_at).cast("timestamp_ntz")
        state = self.read("settled", matching=activity.select("id"))
        finalized = self._adapt(ratings.filter(~is_latest), activity, state, scratch)
        return BatchChanges(
            {"settled": finalized, "pending": ratings.filter(is_latest)}
        )

    def vectors(self) -> DataFrame:
        """Return ``id``, ``factors`` and ``n_applied`` for each user who has rated a known item."""
        finalized, pending = self.snapshot().values()
        provisional = self._adapt(pending, _aggregate_user_activity(pending), finalized)
        return _select_most_trained_vectors(finalized.union(provisional))

    def _adapt(
        self,
        ratings: DataFrame,
        activity: DataFrame,
        state: DataFrame,
        scratch: Scratch | None = None,
    ) -> DataFrame:
        items = self._model.items.selectExpr("id AS item_id", "factors AS h")
        saved = self._model.users.selectExpr("id", "factors", "0L AS n_applied")
        users = _select_most_trained_vectors(
            saved.union(state).join(activity, "id", "left_semi")
        )
        n_rows = activity.selectExpr("coalesce(sum(n), 0)").first()[0]
        hot_users = _find_hot_users(activity)
        joined = lookup_join(ratings, items, "item_id", n_rows=n_rows)
        return adapt_users(
            joined, users, ARRIVAL_ORDER, self._settings, hot_users, scratch, n_rows
        )


class OnlineTrainer(StreamJob):
    """Trains user and item factors in a single pass, with one epoch of stratified SGD per batch.

    New IDs are initialized with random vectors. The step counter and the rating counts that scale
    each ID's regularization carry over between batches.
    """

    tables = {
        "vectors": StateTable(
            "side string, id bigint, factors array<double>, n bigint",
            _select_most_trained_vectors,
        )
    }

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        super().__init__(spark, folder)
        self._settings = replace(settings, epochs=1)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_ratings(stream).select(*RATING_COLUMNS)

    def process(self, batch: DataFrame, scratch: Scratch) -> BatchChanges:
        settings = self._settings
        grid = build_grid(batch, settings, scratch)
        if grid.n_ratings == 0:
            return BatchChanges({})
        existing = self.read(matching=grid.ids.select("side", "id")).withColumnRenamed(
            "n", "earlier"
        )
        initial_factors = init_factors(grid.ids, settings.rank, settings.seed, existing)
        run = TrainingRun.begin(
            grid,
            initial_factors.withColumn("n", F.expr("n + coalesce(earlier, 0)")),
            settings,
            scratch,
            scratch.new_path(),
            progress=Progress(clock=self.counter("clock")),
        ).finish_in(scratch)
        updated = stack_sides(*map(run.vectors, SIDES)).select(
            "side", "id", "factors", "n"
        )
        return BatchChanges({"vectors": updated}, {"clock": run.progress.clock})

    def model(self) -> Model:
        """Return the current model, with each ID's count ``n`` and random initial vector ``start``."""
        initial_vector = uniform_vector(
            self._settings.rank, self._settings.seed, "side", "id"
        )
        return Model.from_stacked(
            self.read().withColumn("start", initial_vector), self._settings.rank
        )
