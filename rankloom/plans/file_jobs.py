"""File-based jobs: train on rating files, write dense factor files and evaluate them."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions.vectors import is_valid_vector
from rankloom.model import Model
from rankloom.operators.scoring import reconstruction_error
from rankloom.plans.training import Trained, factorize
from rankloom.session import run_concurrently, create_local_df
from rankloom.settings import Settings
from rankloom.sources import dense_files
from rankloom.sources.rating_files import Paths, parse_files
from rankloom.sources.storage import Scratch, materialize, require_paths_absent
from rankloom.sources.tables import table_path, write_table


@dataclass(frozen=True)
class DenseModel:
    """The valid vectors from a pair of dense factor files, and the dimensions of those files."""

    model: Model
    n_user_lines: int
    n_item_columns: int


def factorize_files(
    spark: SparkSession,
    rank: int,
    num_blocks: int | None,
    epochs: int,
    beta: float,
    reg: float,
    ratings_path: Paths,
    w_path: str,
    h_path: str,
    *,
    layout: str = "auto",
    report_dir: str | None = None,
    **options,
) -> DataFrame:
    """Train on rating files, write the user and item matrices, and return the training history.

    Malformed lines and lines with an id below 1, which a dense file cannot represent, go to the
    ``quarantine`` table. Per-epoch loss goes to the ``history`` table. Both are written under
    ``report_dir`` (default ``<w_path>.report``). ``options`` are passed to :class:`Settings`.
    """
    settings = Settings(rank, epochs, beta, reg, num_blocks, **options)
    outputs = _TrainingOutputs.claim(spark, w_path, h_path, report_dir)
    with Scratch(spark) as scratch:
        parsed = parse_files(spark, ratings_path, scratch, layout, positive_ids=True)
        trained = factorize(parsed.ratings(), settings)
        outputs.write(trained, parsed.rejected)
    return trained.history


def evaluate_files(
    spark: SparkSession,
    ratings_path: Paths,
    w_path: str,
    h_path: str,
    layout: str = "auto",
) -> DataFrame:
    """Evaluate a pair of dense factor files from any trainer against the observed ratings.

    Returns one row. ``n_scored``, ``n_unscored`` (an id has no valid vector) and ``n_bad`` sum
    to the input line count. See :func:`reconstruction_error` for ``mse`` and ``mse_each``.
    """
    with Scratch(spark) as scratch:
        parsed, dense_model = run_concurrently(
            spark,
            lambda: parse_files(spark, ratings_path, scratch, layout),
            lambda: read_dense_model(spark, w_path, h_path, scratch),
        )
        metrics, n_bad = run_concurrently(
            spark,
            reconstruction_error(
                parsed.ratings(), dense_model.model, known_only=True
            ).first,
            parsed.lines.filter("reason IS NOT NULL").count,
        )
    return create_local_df(
        spark,
        [
            (
                metrics.n - metrics.n_unknown,
                metrics.n_unknown,
                n_bad,
                metrics.mse,
                metrics.mse_each,
            )
        ],
        "n_scored bigint, n_unscored bigint, n_bad bigint, mse double, mse_each double",
    )


def train_and_evaluate_files(
    spark: SparkSession,
    rank: int,
    num_blocks: int | None,
    epochs: int,
    beta: float,
    reg: float,
    ratings_path: Paths,
    w_path: str,
    h_path: str,
    *,
    layout: str = "auto",
    report_dir: str | None = None,
    **options,
) -> DataFrame:
    """Run :func:`factorize_files`, then evaluate the exported model on its training ratings.

    The model is reloaded from the output files, so the returned row also validates the export.
    If training fails, the exception propagates and no metrics are returned.
    """
    settings = Settings(rank, epochs, beta, reg, num_blocks, **options)
    outputs = _TrainingOutputs.claim(spark, w_path, h_path, report_dir)
    with Scratch(spark) as scratch:
        parsed = parse_files(spark, ratings_path, scratch, layout, positive_ids=True)
        outputs.write(factorize(parsed.ratings(), settings), parsed.rejected)
        dense_model = read_dense_model(spark, w_path, h_path, scratch)
        metrics = reconstruction_error(parsed.ratings(), dense_model.model).first()
    shape = dense_model.n_user_lines, dense_model.n_item_columns, dense_model.model.rank
    return create_local_df(
        spark,
        [(metrics.n, *shape, metrics.mse, metrics.mse_each)],
        "n bigint, n_user_lines bigint, n_item_columns bigint, n_factors int,"
        " mse double, mse_each double",
    )


def read_dense_model(
    spark: SparkSession, w_path: str, h_path: str, scratch: Scratch | None = None
) -> DenseModel:
    """Read a pair of dense factor files, dropping invalid vectors.

    The rank is the item file's line count, which is unaffected by corrupt values.

    Raises:
        ValueError: If the user file has vectors, but none of that length.
    """

    def read_factors(reader, path: str) -> tuple[DataFrame, list[int], int]:
        vectors = materialize(reader(spark, path, scratch), scratch)
        lengths_expr = "sort_array(collect_set(nullif(size(factors), 0)))"
        return (
            vectors,
            *vectors.selectExpr(lengths_expr, "greatest(max(id), 0L)").first(),
        )

    (users, user_ranks, n_lines), (items, item_ranks, n_columns) = run_concurrently(
        spark,
        partial(read_factors, dense_files.read_user_factors_csv, w_path),
        partial(read_factors, dense_files.read_item_factors_csv, h_path),
    )
    rank = (item_ranks or user_ranks or [1])[-1]
    if user_ranks and rank not in user_ranks:
        raise ValueError(
            f"{w_path} has rank {user_ranks[-1]}, but {h_path} has rank {rank}"
        )
    is_valid = is_valid_vector("factors", rank)
    return DenseModel(
        Model(users.filter(is_valid), items.filter(is_valid), rank), n_lines, n_columns
    )


@dataclass(frozen=True)
class _TrainingOutputs:
    """Output paths of a training job. Failed training writes nothing, so it is safe to retry."""

    w_path: str
    h_path: str
    report_dir: str

    @classmethod
    def claim(
        cls, spark: SparkSession, w_path: str, h_path: str, report_dir: str | None
    ):
        """Validate the output paths up front to fail fast."""
        report_dir = report_dir or f"{w_path.rstrip('/')}.report"
        if w_path == h_path:
            raise ValueError("the user matrix and the item matrix need different paths")
        report_paths = (
            table_path(report_dir, name) for name in ("quarantine", "history")
        )
        require_paths_absent(spark, w_path, h_path, *report_paths)
        return cls(w_path, h_path, report_dir)

    def write(self, trained: Trained, rejected_df: DataFrame) -> None:
        model = trained.model
        run_concurrently(
            rejected_df.sparkSession,
            lambda: dense_files.write_user_factors_csv(
                model.users, model.rank, self.w_path
            ),
            lambda: dense_files.write_item_factors_csv(
                model.items, model.rank, self.h_path
            ),
            lambda: write_table(trained.history, self.report_dir, "history"),
            lambda: write_table(rejected_df, self.report_dir, "quarantine"),
        )
        trained.free()
