"""Low-rank factorization of large, sparse ratings matrices on Spark."""

import sys

from pyspark import cloudpickle

from rankloom.model import Model
from rankloom.operators.scoring import predict, reconstruction_error, residuals
from rankloom.operators.search import most_similar, top_items_per_user
from rankloom.plans.file_jobs import (
    evaluate_files,
    factorize_files,
    train_and_evaluate_files,
)
from rankloom.plans.training import Trained, continue_training, factorize
from rankloom.settings import Settings
from rankloom.sources.models import ModelStore, load_model, save_model

# Pickle the few task-side functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Model",
    "ModelStore",
    "Settings",
    "Trained",
    "evaluate_files",
    "factorize",
    "factorize_files",
    "load_model",
    "most_similar",
    "predict",
    "reconstruction_error",
    "residuals",
    "save_model",
    "top_items_per_user",
    "train_and_evaluate_files",
]
