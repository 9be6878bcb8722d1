"""Tuning for the Python worker processes that run tasks."""

import gc


def freeze_worker_gc() -> None:
    """Exclude the worker's existing objects from garbage collection. Later calls are no-ops.

    Spark runs a full collection after every task, which otherwise costs more than a short task.
    """
    if not gc.get_freeze_count():
        gc.freeze()
