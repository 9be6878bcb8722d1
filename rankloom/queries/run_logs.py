"""Convergence and early-stopping queries on the logs of previous training runs."""

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import convergence
from rankloom.sources.tables import read_table

FLAGGED_SQL = """falls AS (
    SELECT *, lag(delta_w, 1, 1e9) OVER run - delta_w AS fall_w,
           lag(delta_h, 1, 1e9) OVER run - delta_h AS fall_h
    FROM (SELECT DISTINCT * FROM epoch_log)
    WINDOW run AS (PARTITION BY run_id ORDER BY epoch_no)
), flagged AS (
    SELECT *, coalesce(fall_w <= 1e-5 AND fall_h <= 1e-5, false) AS converged FROM falls
)"""


def convergence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each logged epoch meets the convergence criterion."""
    flags = convergence.convergence_flags(read_table(spark, data_dir, "epoch_log"))
    return flags.select("run_id", "epoch_no", "converged")


CONVERGENCE_FLAGS_SQL = (
    f"WITH {FLAGGED_SQL} SELECT run_id, epoch_no, converged FROM flagged"
)


def early_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when early stopping would have ended each logged run, and the effect on loss."""
    return convergence.early_stop_report(read_table(spark, data_dir, "epoch_log"))


EARLY_STOP_REPORT_SQL = f"""WITH {FLAGGED_SQL}, stopped AS (
    SELECT *, min(epoch_no) FILTER (converged) OVER (PARTITION BY run_id) AS stop_at,
           max(epoch_no) OVER (PARTITION BY run_id) AS end_at,
           CASE WHEN isfinite(loss) THEN loss END AS finite_loss
    FROM flagged
)
SELECT run_id, count(*) AS n_epochs, max(stop_at) AS stop_epoch,
       count(*) FILTER (epoch_no > stop_at) AS epochs_saved,
       max(finite_loss) FILTER (epoch_no = stop_at) AS stop_loss,
       max(finite_loss) FILTER (epoch_no = end_at) AS last_loss,
       coalesce(bool_or(NOT (isfinite(loss) AND isfinite(delta_w) AND isfinite(delta_h))), false)
           AS diverged
FROM stopped GROUP BY run_id"""
