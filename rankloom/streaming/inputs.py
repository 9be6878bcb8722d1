"""Streaming file sources that discover new files recursively under a folder.

Files must be added atomically. Names starting with ``.`` or ``_`` are ignored as in-progress files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rankloom.sources.lines import locate_lines
from rankloom.sources.tables import SCHEMAS


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files using the table's schema from ``SCHEMAS``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(folder)
    )


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text lines with their source file and input split. Large files are read in parallel.

    A stream cannot number its lines; :class:`~rankloom.streaming.TriplesLoader` does so per batch.
    """
    return locate_lines(
        _create_stream_reader(spark, files_per_batch).text(folder, lineSep="\n")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
