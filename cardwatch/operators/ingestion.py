"""Checks on what arrived: topic progress, duplicates, late rows and unreadable times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.parsing import effective_from_time, event_time
from cardwatch.operators.joins import shuffled
from cardwatch.schemas import PAYLOAD_FIELDS

LATE_AFTER = "5 minutes"


def kafka_partition_progress(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, skipped offsets, time range, keyless records."""
    return (
        envelopes.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count_distinct("offset").alias("distinct_offsets"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count_if(F.col("key").isNull()).alias("null_keys"),
        )
        .select(
            "partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
            "first_timestamp",
            "last_timestamp",
            "null_keys",
        )
    )


def duplicate_transaction_ids(silver: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more silver rows and how the copies differ."""
    return (
        silver.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
            F.count_distinct("amount").alias("distinct_amounts"),
            F.min("kafka_timestamp").alias("first_kafka_timestamp"),
            F.max("kafka_timestamp").alias("last_kafka_timestamp"),
        )
        .where(F.col("copies") >= 2)
    )


def time_range_bounds(times: DataFrame, ranges: int) -> list[int]:
    """``ranges - 1`` approximate quantiles (microseconds) of ``kafka_timestamp``:
    bounds of ranges holding about equally many rows. One small aggregate."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    row = times.select(F.percentile_approx(F.unix_micros("kafka_timestamp"), probs, 10_000).alias("b")).first()
    return sorted(set(row.b or [])) if row is not None else []


def late_transactions(
    silver: DataFrame, delay: str = LATE_AFTER, ranges: int | None = None, times: DataFrame | None = None
) -> DataFrame:
    """Rows whose event time is more than ``delay`` behind the newest event time already seen.

    "Already seen" means on any row with a strictly earlier broker time. The
    running maximum over broker time is computed without one global ordered
    pass and without grouping rows by a time bucket that a burst could fill:

    1. one row per distinct broker time with its greatest event time (a
       partial aggregate, so a time shared by many rows collapses map-side);
    2. broker time is cut into ``ranges`` ranges at approximate quantiles
       (taken from ``times``, e.g. the raw records' broker times, which need no
       parsing; default ``silver``); within each range a window ordered by time
       gives the greatest event time of the earlier times in the range;
    3. the ranges' maxima (one row per range) give, by a running max, the
       greatest event time of all earlier ranges;
    4. rows join back to their broker time's result (adaptive execution splits
       a broker time that holds very many rows).
    """
    spark = silver.sparkSession
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    bounds = time_range_bounds(silver if times is None else times, n)
    micros = F.unix_micros("kafka_timestamp")
    if bounds:
        time_range = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= micros))
    else:
        time_range = F.lit(0)
    timed = silver.select(
        "kafka_partition",
        "kafka_offset",
        "transaction_id",
        "kafka_timestamp",
        event_time(F.col("transaction_timestamp")).alias("event_time"),
    )
    per_time = (
        timed.groupBy("kafka_timestamp")
        .agg(F.max("event_time").alias("at_time"))
        .withColumn("time_range", time_range)
    )
    within = per_time.withColumn(
        "before_in_range",
        F.max("at_time").over(
            Window.partitionBy("time_range").orderBy("kafka_timestamp").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    earlier_ranges = (
        per_time.groupBy("time_range")
        .agg(F.max("at_time").alias("range_max"))
        .select(
            "time_range",
            F.max("range_max")
            .over(Window.orderBy("time_range").rowsBetween(Window.unboundedPreceding, -1))
            .alias("before_range"),
        )
    )
    newest_before = within.join(earlier_ranges, "time_range", "left").select(
        "kafka_timestamp", F.greatest("before_range", "before_in_range").alias("max_event_time_before")
    )
    return (
        timed.where(F.col("event_time").isNotNull())
        .join(shuffled(newest_before), "kafka_timestamp", "inner")
        .where(F.col("event_time") < F.col("max_event_time_before") - F.expr(f"INTERVAL {delay}"))
        .select(
            "kafka_partition",
            "kafka_offset",
            "transaction_id",
            "event_time",
            "kafka_timestamp",
            "max_event_time_before",
            (
                (F.unix_micros("max_event_time_before") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
            ).alias("lateness_seconds"),
        )
    )


def timestamp_parse_failures(silver: DataFrame, watchlist_records: DataFrame) -> DataFrame:
    """Records whose time text is present but unreadable, from both producers.

    ``watchlist_records`` are watchlist lines parsed as in bronze, still
    carrying ``source_file`` and ``line_number``.
    """
    tx = silver.where(
        F.col("transaction_timestamp").isNotNull() & event_time(F.col("transaction_timestamp")).isNull()
    ).select(
        F.lit("transaction").alias("source"),
        F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("record"),
        F.col("transaction_timestamp").alias("raw_text"),
    )
    wl = watchlist_records.where(
        F.col("effective_from").isNotNull() & effective_from_time(F.col("effective_from")).isNull()
    ).select(
        F.lit("watchlist").alias("source"),
        F.concat_ws(":", F.col("source_file"), F.col("line_number").cast("string")).alias("record"),
        F.col("effective_from").alias("raw_text"),
    )
    return tx.unionByName(wl)


def transactions_current(silver: DataFrame) -> DataFrame:
    """The latest record of each transaction by broker time, partition and offset, and its number of records.

    Works on a stream in update mode as well, where it keeps a stored table current.
    """
    order = ["kafka_timestamp", "kafka_partition", "kafka_offset"]
    payload = [c for c in PAYLOAD_FIELDS if c != "transaction_id"]
    return (
        silver.groupBy("transaction_id")
        .agg(F.max(F.struct(*order, *payload)).alias("row"), F.count(F.lit(1)).alias("records"))
        .select("transaction_id", *(f"row.{c}" for c in [*payload, *order[1:], order[0]]), "records")
    )
