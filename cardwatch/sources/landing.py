"""The watchlist landing folder: JSON-lines files dropped by upstream teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(reader, folder: str) -> DataFrame:
    return reader.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line"),
    )


def watchlist_landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each new file in the folder is read once, as ``(source_file, line)`` rows.

    The stream's checkpoint remembers the files already read, so a file is
    ingested once also across restarts; a file delivered again under a new
    name is a new file.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines(reader, folder)


def watchlist_landing_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All files of the folder as ``(source_file, line)`` rows, read once as a batch."""
    return _lines(spark.read, folder)
