"""Silver layer: parsed, typed and validated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.parsing import effective_from_time, event_time, typed_payload
from cardwatch.functions.clock import processing_time
from cardwatch.operators.quality import TRANSACTION_RULES, Rule, expect_or_drop
from cardwatch.schemas import PAYLOAD_FIELDS, SILVER_TRANSACTION_COLUMNS, SILVER_WATCHLIST_COLUMNS, WATCHLIST_FIELDS

_LINEAGE = {
    "topic": "kafka_topic",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_timestamp",
    "ingestion_timestamp": "bronze_ingestion_timestamp",
}


def parsed_transactions(bronze: DataFrame) -> DataFrame:
    """Every bronze row with its payload parsed into the sixteen fields, before any rule.

    Keeps the raw ``value`` text and the Kafka lineage columns. The payload is
    parsed exactly once per row: the parsed struct is unpacked by a generator
    (``inline`` of a one-element array), which later filters on the fields
    cannot be pushed beneath. Without it Catalyst would push the id checks
    below the projection and parse the JSON once per check.
    """
    lineage = list(_LINEAGE.values())
    unpacked = bronze.select(
        F.inline(F.array(typed_payload(F.col("value")))),
        F.col("value"),
        *[F.col(src).alias(dst) for src, dst in _LINEAGE.items()],
    )
    return unpacked.select(*PAYLOAD_FIELDS, "value", *lineage)


def silver_from_parsed(
    parsed: DataFrame, now: Column | None = None, rules: Sequence[Rule] = TRANSACTION_RULES
) -> DataFrame:
    """Silver rows from parsed transactions: drop rules applied, warn rules only counted."""
    return (
        expect_or_drop(parsed, rules)
        .withColumn("silver_ingestion_timestamp", processing_time(now))
        .select(*SILVER_TRANSACTION_COLUMNS)
    )


def silver_transactions(
    bronze: DataFrame, now: Column | None = None, rules: Sequence[Rule] = TRANSACTION_RULES
) -> DataFrame:
    """Parsed transactions that pass the drop rules; warn rules keep their rows."""
    return silver_from_parsed(parsed_transactions(bronze), now, rules)


def with_event_time(silver: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the transaction's event time read from ``transaction_timestamp`` text."""
    return silver.withColumn(name, event_time(F.col("transaction_timestamp")))


def normalise_watchlist(records: DataFrame) -> DataFrame:
    """Upper-case id, status, risk level and action (full Unicode, no trimming) and
    parse ``effective_from``; every other column is kept as it is."""
    upper = {"watchlist_id", "status", "risk_level", "action"}
    cols = []
    for name in records.columns:
        if name in upper:
            cols.append(F.upper(F.col(name)).alias(name))
        elif name == "effective_from":
            cols.append(effective_from_time(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return records.select(*cols)


def silver_watchlist(bronze: DataFrame, now: Column | None = None) -> DataFrame:
    """Normalised watchlist rows; nothing is filtered or de-duplicated.

    Drops the rescue column and the bronze ingestion time.
    """
    return (
        normalise_watchlist(bronze.select(*WATCHLIST_FIELDS, "source_file"))
        .withColumn("silver_ingestion_timestamp", processing_time(now))
        .select(*SILVER_WATCHLIST_COLUMNS)
    )


__all__ = [
    "PAYLOAD_FIELDS",
    "parsed_transactions",
    "silver_from_parsed",
    "silver_transactions",
    "silver_watchlist",
    "normalise_watchlist",
    "with_event_time",
]
