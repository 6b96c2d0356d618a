"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwatch.schemas import ENVELOPE_SCHEMA


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` (default: the cluster's
    parallelism) when its scan yields fewer partitions.

    A table stored as one large file with one row group is read by a single
    task; a many-file table already has enough splits and is left unshuffled.
    """
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): keep the scan as it is
        return df
    if splits < target:
        return df.repartition(target)
    return df


class TableFolder:
    """Reads the raw tables of one deployment (or one test scale) by name.

    Each read is a fresh, lazy Parquet scan, so Catalyst prunes columns and
    pushes filters into the scan of whatever the caller selects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def location(self, name: str) -> str:
        return os.path.join(self.path, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def stream(self, name: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table's files as a stream: each new file is read once."""
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.stream_location(name))

    def envelope_stream(self) -> DataFrame:
        """Captured records as a stream, spread like :meth:`card_envelopes`: the tables that
        later streams read then have several files, and so are parsed by several tasks."""
        records = self.stream("card_envelopes", ENVELOPE_SCHEMA)
        cores = self.spark.sparkContext.defaultParallelism
        return records.repartition(cores) if self.read("card_envelopes").rdd.getNumPartitions() < cores else records

    def stream_location(self, name: str) -> str:
        """A path a file stream can watch: the table's folder, or for a table kept
        as one file, a glob that matches exactly that file."""
        path = self.location(name)
        if os.path.isfile(path):
            return path[:-1] + "[" + path[-1] + "]"
        return path

    def card_envelopes(self) -> DataFrame:
        """Captured records; spread over the cluster when the files give too few splits,
        because parsing the payloads is the heaviest step of every job."""
        return spread(self.read("card_envelopes"))

    def cardholders(self) -> DataFrame:
        return self.read("cardholders")

    def watchlist_lines(self) -> DataFrame:
        return self.read("watchlist_lines")

    def delivery_log(self) -> DataFrame:
        return self.read("delivery_log")

    def suppressed_recipients(self) -> DataFrame:
        return self.read("suppressed_recipients")
