"""Event-time window counts: tumbling and sliding, closed by a watermark or over all history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.schemas import WINDOW_COUNT_COLUMNS

MINUTE = "1 minute"
SLIDE_WINDOW = "5 minutes"
SLIDE_STEP = "1 minute"
SLIDE_STEPS = 5  # a five-minute window sliding by one minute covers five one-minute buckets
WATERMARK_DELAY = "5 minutes"


def _minute_buckets(timed: DataFrame, time_col: str) -> DataFrame:
    """Per one-minute bucket: row count and the bucket's greatest event time."""
    return (
        timed.where(F.col(time_col).isNotNull())
        .select(F.window(time_col, MINUTE).alias("w"), time_col)
        .groupBy("w")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.max(time_col).alias("latest"),
            F.max("w.end").alias("bucket_end"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "transaction_count",
            "latest",
            "bucket_end",
        )
    )


def tumbling_count_all(timed: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Rows per one-minute window aligned to the epoch, over all history; NULL times are skipped."""
    return _minute_buckets(timed, time_col).select(*WINDOW_COUNT_COLUMNS)


def _slide(buckets: DataFrame) -> DataFrame:
    """Five-minute windows sliding by one minute, summed from one-minute buckets.

    A row at minute ``m`` falls in the windows starting at ``m - 4 .. m``
    minutes, so each bucket is fanned out five ways after aggregation rather
    than each row before it.
    """
    offsets = F.sequence(F.lit(0), F.lit(SLIDE_STEPS - 1))
    fanned = buckets.select(
        F.explode(offsets).alias("k"), "window_start", "transaction_count", "latest", "bucket_end"
    ).select(
        (F.col("window_start") - F.make_dt_interval(F.lit(0), F.lit(0), F.col("k"))).alias("window_start"),
        "transaction_count",
        "latest",
        "bucket_end",
    )
    return fanned.groupBy("window_start").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.max("latest").alias("latest"),
        (F.min("window_start") + F.expr(f"INTERVAL {SLIDE_WINDOW}")).alias("window_end"),
    )


def sliding_count_all(timed: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Rows per five-minute window sliding by one minute, over all history."""
    return _slide(_minute_buckets(timed, time_col)).select(*WINDOW_COUNT_COLUMNS)


def _closed(windows: DataFrame, delay: str) -> DataFrame:
    """Keep windows a stream with a watermark of ``delay`` has closed after reading all rows.

    The watermark is the greatest event time, cut to whole milliseconds, minus
    ``delay``. It is taken over the already aggregated windows (one row per
    window: bounded by the time span covered, not by the number of rows), so
    the records are read and parsed once.
    """
    latest = F.max("latest").over(Window.partitionBy())
    cut = F.timestamp_millis(F.unix_millis(latest)) - F.expr(f"INTERVAL {delay}")
    return windows.withColumn("_cut", cut).where(F.col("window_end") <= F.col("_cut")).drop("_cut")


def tumbling_count(timed: DataFrame, time_col: str = "event_time", delay: str = WATERMARK_DELAY) -> DataFrame:
    """One-minute windows closed by the watermark: the windows a stream has emitted."""
    buckets = _minute_buckets(timed, time_col).withColumn("window_end", F.col("bucket_end"))
    return _closed(buckets, delay).select(*WINDOW_COUNT_COLUMNS)


def sliding_count(timed: DataFrame, time_col: str = "event_time", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Sliding windows closed by the watermark: the windows a stream has emitted."""
    return _closed(_slide(_minute_buckets(timed, time_col)), delay).select(*WINDOW_COUNT_COLUMNS)


def transactions_per_minute(tumbling: DataFrame, as_of: datetime | str, span: str = "60 minutes") -> DataFrame:
    """The per-minute series for the ``span`` before ``as_of``: start in [as_of - span, as_of)."""
    end = F.lit(as_of).cast("timestamp")
    return tumbling.where(
        (F.col("window_start") >= end - F.expr(f"INTERVAL {span}")) & (F.col("window_start") < end)
    ).select("window_start", "transaction_count")


def stream_window_counts(
    timed: DataFrame,
    time_col: str = "event_time",
    size: str = MINUTE,
    slide: str | None = None,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Streaming window counts under a watermark, for append mode.

    Each window is emitted once, when the watermark passes its end; a row that
    arrives after its window closed is dropped by the watermark.
    """
    window = F.window(time_col, size) if slide is None else F.window(time_col, size, slide)
    return (
        timed.where(F.col(time_col).isNotNull())
        .withWatermark(time_col, delay)
        .groupBy(window.alias("w"))
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "transaction_count")
    )
