"""Early stopping: training has converged once the factor deltas drop by at most a tolerance.

The check is one-sided, so increasing deltas also pass it and a run that starts to diverge stops.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.vectors import is_finite
from rankloom.operators.joins import HotKeys, lookup_join
from rankloom.operators.ordering import with_previous

# The default tolerance, and the delta that the first epoch is compared with.
TOLERANCE = 0.00001
INITIAL_DELTA = 1e9

DELTAS = ("delta_w", "delta_h")


def has_converged(previous, current, tol: float = TOLERANCE):
    """Check one side for convergence, given two numbers or columns. A NaN difference fails."""
    return previous - current <= tol


def convergence_flags(epoch_log: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Deduplicate the log by ``run_id`` and ``epoch_no``, and add a ``converged`` flag.

    Each epoch is compared with the previous logged epoch. A null delta counts as not converged.
    """
    epochs = with_previous(
        _deduplicate_epochs(epoch_log), ["run_id"], "epoch_no", DELTAS
    )
    users_converged, items_converged = (
        has_converged(
            F.expr(f"if(previous IS NULL, {INITIAL_DELTA}D, previous.{delta})"),
            F.col(delta),
            tol,
        )
        for delta in DELTAS
    )
    converged = F.coalesce(users_converged & items_converged, F.lit(False))
    return epochs.withColumn("converged", converged).drop("previous")


def early_stop_report(epoch_log: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Report each run's early stopping epoch, the epochs it would save, and whether it diverged."""
    stop_epochs = (
        convergence_flags(epoch_log, tol)
        .filter("converged")
        .groupBy("run_id")
        .agg(F.min("epoch_no").alias("stop_epoch"))
    )
    epochs = lookup_join(
        _deduplicate_epochs(epoch_log),
        stop_epochs,
        "run_id",
        "left",
        HotKeys(epoch_log),
    )
    finite_loss = F.when(is_finite("loss"), F.col("loss"))
    # NaN sorts above infinity, and greatest() skips nulls.
    diverged = F.expr(
        "greatest(0D, abs(loss), abs(delta_w), abs(delta_h)) >= double('inf')"
    )
    return epochs.groupBy("run_id").agg(
        F.count("*").alias("n_epochs"),
        F.max("stop_epoch").alias("stop_epoch"),
        F.expr("count_if(epoch_no > stop_epoch) AS epochs_saved"),
        F.max(F.when(F.expr("epoch_no = stop_epoch"), finite_loss)).alias("stop_loss"),
        F.max_by(finite_loss, "epoch_no").alias("last_loss"),
        F.bool_or(diverged).alias("diverged"),
    )


def _deduplicate_epochs(epoch_log: DataFrame) -> DataFrame:
    return epoch_log.dropDuplicates(["run_id", "epoch_no"])
