"""Structured Streaming jobs that update tables incrementally with exactly-once semantics."""

from rankloom.streaming.ingest import CellMerger, RatingCounts, TriplesLoader
from rankloom.streaming.inputs import read_file_stream, read_line_stream
from rankloom.streaming.job import StreamJob
from rankloom.streaming.learning import OnlineTrainer, UserAdapter
from rankloom.streaming.serving import DailyError, RequestScorer, ServedVectors

__all__ = [
    "CellMerger",
    "DailyError",
    "OnlineTrainer",
    "RatingCounts",
    "RequestScorer",
    "ServedVectors",
    "StreamJob",
    "TriplesLoader",
    "UserAdapter",
    "read_file_stream",
    "read_line_stream",
]
