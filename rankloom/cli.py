"""Command-line interface for the file jobs: ``train``, ``evaluate`` and ``train-evaluate``."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rankloom.plans.file_jobs import (
    evaluate_files,
    factorize_files,
    train_and_evaluate_files,
)
from rankloom.plans.runs import DivergedError
from rankloom.settings import GRIDS, Settings
from rankloom.sources.rating_files import LAYOUTS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its report as JSON Lines. Exit with status 1 if the job fails."""
    parser = _parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    spark = SparkSession.builder.appName("rankloom").getOrCreate()
    try:
        report = job(spark, **args)
    except (ValueError, OSError, DivergedError) as error:
        parser.exit(1, f"rankloom: {error}\n")
    for row in report.collect():
        print(json.dumps(row.asDict()))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rankloom", description="Factorize a sparse ratings matrix."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job, summary in (
        (
            "train",
            factorize_files,
            "learn the factors, write them, and print each epoch's loss",
        ),
        ("evaluate", evaluate_files, "print the error of two dense factor files"),
        (
            "train-evaluate",
            train_and_evaluate_files,
            "train, then evaluate the written files",
        ),
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        if job is not evaluate_files:
            _add_training_arguments(subparser)
        subparser.add_argument("ratings_path", help="file, folder or glob of ratings")
        subparser.add_argument("w_path", help="dense user matrix, one line per user")
        subparser.add_argument("h_path", help="dense item matrix, one column per item")
        subparser.add_argument("--layout", choices=("auto", *LAYOUTS), default="auto")
    return parser


def _add_training_arguments(parser: argparse.ArgumentParser) -> None:
    defaults = Settings()
    parser.add_argument("rank", type=int, help="factors per user and item")
    parser.add_argument(
        "num_blocks", type=_count_or_auto, help="blocks per side, or 'auto'"
    )
    parser.add_argument("epochs", type=int, help="passes over the ratings")
    parser.add_argument("beta", type=float, help="decay of the step size")
    parser.add_argument("reg", type=float, help="L2 penalty")
    parser.add_argument(
        "--tol", type=float, help="stop once the factors level off within this"
    )
    parser.add_argument("--grid", choices=GRIDS, default=defaults.grid)
    parser.add_argument("--seed", type=int, default=defaults.seed)
    parser.add_argument(
        "--tau0", type=float, default=defaults.tau0, help="first step number"
    )
    parser.add_argument(
        "--rate", type=float, default=defaults.rate, help="scale of the steps"
    )
    parser.add_argument(
        "--report-dir", help="where the quarantine and the history are written"
    )


def _count_or_auto(text: str) -> int | None:
    return None if text == "auto" else int(text)
