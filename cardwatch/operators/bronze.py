"""Bronze layer: raw records landed as text with their lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.clock import processing_time
from cardwatch.functions.json_members import json_object_members, numbers_as_text, rescued_members
from cardwatch.functions.parsing import decode_utf8
from cardwatch.schemas import BRONZE_TRANSACTION_COLUMNS, BRONZE_WATCHLIST_COLUMNS, WATCHLIST_FIELDS, WATCHLIST_SCHEMA


def bronze_transactions(envelopes: DataFrame, now: Column | None = None) -> DataFrame:
    """One row per Kafka record: key and value decoded as UTF-8 text, metadata copied.

    Nothing is dropped, merged or added; invalid UTF-8 decodes to NULL.
    ``ingestion_timestamp`` is the processing time (or ``now`` when given).
    """
    return envelopes.select(
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        processing_time(now).alias("ingestion_timestamp"),
    ).select(*BRONZE_TRANSACTION_COLUMNS)


def is_blank(line: Column) -> Column:
    return line.isNull() | (F.trim(line, F.lit(" \t\r\n\f\u000b")) == "")


def _as_given(name: str) -> Column:
    """A field's text; a number keeps its digits, which the plain reading may have rewritten."""
    parsed = F.col(f"record.parsed.{name}")
    return F.when(parsed.rlike("^-?[0-9]"), F.col(f"record.exact.{name}")).otherwise(parsed)


def watchlist_records(lines: DataFrame) -> DataFrame:
    """Parse watchlist lines into the eleven text fields plus ``_rescued_data``.

    Blank lines give no row. A line that is not one JSON object gives NULL
    fields. Strings are kept as given; numbers, booleans, objects and arrays
    keep their JSON text. Extra columns of ``lines`` are carried along.
    """
    members = json_object_members(F.col("line"))
    parsed, exact = (F.from_json(line, WATCHLIST_SCHEMA) for line in (F.col("line"), numbers_as_text(F.col("line"))))
    record = F.when(members.isNotNull(), F.struct(parsed.alias("parsed"), exact.alias("exact")))
    extra = [c for c in lines.columns if c != "line"]
    return (
        lines.where(~is_blank(F.col("line")))
        .select(record.alias("record"), rescued_members(F.col("line"), WATCHLIST_FIELDS).alias("_rescued_data"), *extra)
        .select(*[_as_given(n).alias(n) for n in WATCHLIST_FIELDS], "_rescued_data", *extra)
    )


def bronze_watchlist(lines: DataFrame, now: Column | None = None) -> DataFrame:
    """Bronze watchlist rows from ``(source_file, line)`` rows of the landing files."""
    return (
        watchlist_records(lines.select("source_file", "line"))
        .withColumn("ingestion_timestamp", processing_time(now))
        .select(*BRONZE_WATCHLIST_COLUMNS)
    )
