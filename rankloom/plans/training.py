"""Train a model on a ratings table with stratified stochastic gradient descent."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.model import SIDES, Model, stack_sides
from rankloom.operators.blocks import select_stratum
from rankloom.operators.factors import init_factors, upsert_factors
from rankloom.operators.grids import Grid, hashed_grid, ordered_grid
from rankloom.operators.matrix import invalid_ratings, valid_ratings
from rankloom.operators.scoring import known_ratings
from rankloom.plans.runs import PackedRatings, Progress, TrainingRun
from rankloom.session import run_concurrently
from rankloom.settings import Settings
from rankloom.sources.models import ModelStore, save_model
from rankloom.sources.storage import Scratch, require_paths_absent
from rankloom.sources.tables import table_path, write_table
from rankloom.sources.versions import VersionedFolder


@dataclass(frozen=True)
class Trained:
    """A model and its training history: one row per epoch with the loss and change in factors.

    Until it is saved, the model is backed by files in the run's ``workspace``.
    """

    model: Model
    history: DataFrame
    workspace: Scratch | None = None

    def save(self, output_dir: str) -> "Trained":
        """Write both factor tables and the ``history`` table, and return the reloaded result.

        This deletes the workspace, so use the returned instance afterwards.
        """
        saved = run_concurrently(
            self.history.sparkSession,
            lambda: save_model(self.model, output_dir),
            lambda: write_table(self.history, output_dir, "history"),
        )
        self.free()
        return Trained(*saved)

    def free(self) -> None:
        """Delete the workspace, including any unsaved model. The history remains readable."""
        if self.workspace is not None:
            self.workspace.free()


def factorize(
    ratings: DataFrame, settings: Settings, initial_model: Model | None = None
) -> Trained:
    """Learn a factor vector for every user and item in the valid ratings.

    Vectors are initialized from ``initial_model`` where available, and randomly otherwise.
    Vectors in ``initial_model`` without ratings are carried over unchanged. For fixed settings,
    the result is independent of row order and cluster size.

    Raises:
        ValueError: If there are no valid ratings and no initial model.
        DivergedError: If the step sizes are too large for the data.
    """
    with Scratch(ratings.sparkSession) as scratch, _scratch_with_cleanup_on_error(
        ratings.sparkSession
    ) as workspace:
        grid = build_grid(ratings, settings, scratch)
        if grid.n_ratings == 0 and initial_model is None:
            raise ValueError("there are no usable ratings to train on")
        run = _start_run(
            grid, settings, scratch, initial_model, workspace.new_path()
        ).advance()
        return replace(_build_training_result(run, initial_model), workspace=workspace)


def factorize_table(ratings: DataFrame, settings: Settings, output_dir: str) -> Trained:
    """Train on a raw table, save the model and history, and send invalid rows to ``quarantine``."""
    spark = ratings.sparkSession
    table_names = ("user_factors", "item_factors", "history", "quarantine")
    require_paths_absent(spark, *(table_path(output_dir, name) for name in table_names))
    saved, _ = run_concurrently(
        spark,
        partial(factorize(ratings, settings).save, output_dir),
        partial(write_table, invalid_ratings(ratings), output_dir, "quarantine"),
    )
    return saved


def continue_training(ratings: DataFrame, model: Model, settings: Settings) -> Trained:
    """Continue training on ratings whose ids are in the model. No ids are added or dropped."""
    with Scratch(ratings.sparkSession) as scratch:
        return factorize(filter_known_ratings(ratings, model, scratch), settings, model)


def refresh_model(ratings: DataFrame, model: Model, settings: Settings) -> Trained:
    """Continue training on all ratings, labeling each id ``trained``, ``added`` or ``kept``."""
    with Scratch(ratings.sparkSession) as scratch, _scratch_with_cleanup_on_error(
        ratings.sparkSession
    ) as workspace:
        grid = build_grid(ratings, settings, scratch)
        run = _start_run(grid, settings, scratch, model, workspace.new_path()).advance()

    def merge_factors(side: str) -> DataFrame:
        saved_df = model.side(side).selectExpr("id", "factors AS saved")
        joined_df = run.vectors(side).join(saved_df, "id", "full")
        return joined_df.selectExpr(
            "id",
            "coalesce(factors, saved) AS factors",
            """CASE WHEN factors IS NULL THEN 'kept'
                    WHEN saved IS NULL THEN 'added'
                    ELSE 'trained' END AS status""",
        )

    return Trained(
        Model(*map(merge_factors, SIDES), model.rank), run.history(), workspace
    )


def train_single_stratum(
    ratings: DataFrame,
    model: Model,
    settings: Settings,
    stratum: int,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Train a single stratum of the first epoch, using the same step sizes as in a full run.

    Returns ``side``, ``id``, ``factors`` and ``loss`` for each updated vector.
    """
    run_dir = (scratch or Scratch(ratings.sparkSession)).new_path()
    with Scratch(ratings.sparkSession) as temp_scratch:
        grid = build_grid(
            filter_known_ratings(ratings, model, temp_scratch), settings, temp_scratch
        )
        geometry = grid.geometry
        if not 0 <= stratum < geometry.num_blocks:
            raise ValueError(
                f"stratum must be from 0 to {geometry.num_blocks - 1}, not {stratum}"
            )
        stratum_grid = replace(
            grid, ratings=select_stratum(grid.ratings, stratum, geometry.num_blocks)
        )
        stratum_offset = grid.ratings.filter(F.col("stratum") < stratum).count()
        progress = Progress(step=geometry.first_step(stratum), clock=stratum_offset)
        run = _start_run(
            stratum_grid, settings, temp_scratch, model, run_dir, progress=progress
        ).advance(max_strata=1)
    vectors = stack_sides(*map(run.vectors, SIDES))
    return vectors.filter("visits > 0").select("side", "id", "factors", "loss")


def start_resumable_training(
    ratings: DataFrame,
    settings: Settings,
    run_dir: str,
    initial_model: Model | None = None,
    known_only: bool = False,
    max_strata: int | None = None,
) -> Trained | None:
    """Train like :func:`factorize`, checkpointing to ``run_dir`` for :func:`resume_training`.

    With ``known_only``, use only ratings whose ids are in ``initial_model``. With ``max_strata``,
    stop after that many strata and return ``None`` if more remain.
    """
    spark = ratings.sparkSession
    if VersionedFolder(spark, run_dir).manifest is not None:
        raise FileExistsError(f"{run_dir} already holds a training run")
    if initial_model is not None:
        initial_model = ModelStore(spark, f"{run_dir}/start").publish(initial_model)
    with Scratch(spark) as scratch:
        if known_only:
            ratings = filter_known_ratings(ratings, initial_model, scratch)
        grid = build_grid(ratings, settings, scratch)
        run = _start_run(
            grid, settings, scratch, initial_model, run_dir, resumable=True
        )
    return (
        _build_training_result(run, initial_model)
        if run.advance(max_strata).finished
        else None
    )


def resume_training(
    spark: SparkSession, settings: Settings, run_dir: str, max_strata: int | None = None
) -> Trained | None:
    """Resume a stopped or crashed run from ``run_dir``. The result matches an uninterrupted run.

    Raises:
        ValueError: If the run was started with different settings.
    """
    run = TrainingRun(VersionedFolder(spark, run_dir), settings)
    initial_store = ModelStore(spark, f"{run_dir}/start")
    initial_model = None if initial_store.is_empty else initial_store.current()
    return (
        _build_training_result(run, initial_model)
        if run.advance(max_strata).finished
        else None
    )


def filter_known_ratings(
    ratings: DataFrame, model: Model, scratch: Scratch
) -> DataFrame:
    """Return valid ratings with ids in the model, materialized since training reads them twice."""
    return scratch.keep(known_ratings(_cast_and_filter_ratings(ratings), model))


def build_grid(
    ratings: DataFrame, settings: Settings, scratch: Scratch, num_runs: int = 1
) -> Grid:
    """Partition the valid ratings into the grid specified by ``settings``.

    ``num_runs`` concurrent runs on the grid share the available cores, so each needs fewer lanes.
    """
    grid_builder = ordered_grid if settings.grid == "ordered" else hashed_grid
    return grid_builder(_cast_and_filter_ratings(ratings), settings, scratch, num_runs)


def train_on_grid(
    grid: Grid,
    settings: Settings,
    scratch: Scratch,
    initial_model: Model | None = None,
    packed_ratings: PackedRatings | None = None,
    rated_only: bool = False,
) -> Trained:
    """Train on a prebuilt grid and optional packed ratings, which can be reused across runs.

    The model is valid for the lifetime of ``scratch``. With ``rated_only``, vectors in
    ``initial_model`` that have no ratings are dropped, which avoids joining the two models.
    """
    run = _start_run(
        grid,
        settings,
        scratch,
        initial_model,
        scratch.new_path(),
        packed=packed_ratings,
    )
    return _build_training_result(
        run.finish_in(scratch), None if rated_only else initial_model
    )


@contextmanager
def _scratch_with_cleanup_on_error(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch space that is cleaned up only if the ``with`` block raises."""
    with ExitStack() as cleanup_stack:
        yield cleanup_stack.enter_context(Scratch(spark))
        cleanup_stack.pop_all()


def _cast_and_filter_ratings(ratings: DataFrame) -> DataFrame:
    return valid_ratings(
        ratings.selectExpr(
            "bigint(user_id) AS user_id",
            "bigint(item_id) AS item_id",
            "double(rating) AS rating",
        )
    )


def _start_run(
    grid: Grid,
    settings: Settings,
    scratch: Scratch,
    initial_model: Model | None,
    run_dir: str,
    **options,
) -> TrainingRun:
    if initial_model is not None and initial_model.rank != settings.rank:
        raise ValueError(
            f"cannot train a model of rank {initial_model.rank} at rank {settings.rank}"
        )
    existing_df = (
        None
        if initial_model is None
        else initial_model.stacked().select("side", "id", "factors")
    )
    vectors = init_factors(grid.ids, settings.rank, settings.seed, existing_df)
    return TrainingRun.begin(grid, vectors, settings, scratch, run_dir, **options)


def _build_training_result(run: TrainingRun, initial_model: Model | None) -> Trained:
    def build_factor_table(side: str) -> DataFrame:
        trained_df = run.vectors(side).select("id", "factors")
        if initial_model is None:
            return trained_df
        return upsert_factors(
            initial_model.side(side).select("id", "factors"), trained_df
        )

    return Trained(
        Model(*map(build_factor_table, SIDES), run.settings.rank), run.history()
    )
