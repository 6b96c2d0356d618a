"""Streams whose results depend on arrival order: windowed counts and the watchlist join.

A 5-minute watermark trails the greatest event time seen in earlier
micro-batches. A windowed count takes an out-of-order row while its window is
open and drops it once the watermark has passed the window's end. The
watchlist join keeps both sides' rows in state and matches them across
micro-batches in either arrival order; rows behind the shared watermark (the
smaller of the two sides' watermarks) are dropped. Without a time bound the
join never evicts state; with ``validity`` it keeps only entries within the
validity interval plus the watermarks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators import alerts as A
from cardwatch.operators.bronze import bronze_transactions, bronze_watchlist
from cardwatch.operators.silver import silver_transactions, silver_watchlist, with_event_time
from cardwatch.operators.windows import MINUTE, WATERMARK_DELAY, stream_window_counts
from cardwatch.streaming.runs import StreamRun, run_available, run_batches, stateful_streams

RECOVERED = -1  # stands for a micro-batch number on alerts that no micro-batch raised


def late_data_windows(
    envelope_stream: DataFrame,
    root: str,
    size: str = MINUTE,
    slide: str | None = None,
    delay: str = WATERMARK_DELAY,
) -> tuple[DataFrame, StreamRun]:
    """Windowed counts of a record stream under a watermark, written to ``<root>/windows``.

    Returns the emitted windows (a batch read of the table) and the run report,
    whose ``late_rows_dropped`` counts rows that arrived after their window closed.
    """
    timed = with_event_time(silver_transactions(bronze_transactions(envelope_stream)))
    counts = stream_window_counts(timed, size=size, slide=slide, delay=delay)
    path = os.path.join(root, "windows")
    spark = envelope_stream.sparkSession
    with stateful_streams(spark):
        run = run_available(counts, path, os.path.join(root, "checkpoints", "windows"))
    return spark.read.parquet(path), run


def late_data_join(
    envelope_stream: DataFrame,
    watchlist_line_stream: DataFrame,
    cardholders: DataFrame,
    root: str,
    delay: str = WATERMARK_DELAY,
    validity: str | None = None,
    count_state: bool = True,
) -> tuple[DataFrame, StreamRun]:
    """The fraud alert join of two watermarked streams, written to ``<root>/alerts``, one folder per micro-batch.

    Without ``count_state`` the run report has no ``state_rows``, and the join is quicker.
    """
    silver = silver_transactions(bronze_transactions(envelope_stream))
    watchlist = silver_watchlist(bronze_watchlist(watchlist_line_stream.select("source_file", "line")))
    alerts = A.fraud_card_alerts(silver, watchlist, cardholders, validity=validity, watermark=delay)
    path, spark = os.path.join(root, "alerts"), envelope_stream.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        # overwritten when a micro-batch is replayed
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    with stateful_streams(spark, count_state):
        run = run_batches(alerts, store, os.path.join(root, "checkpoints", "alerts"))
    return spark.read.parquet(path).drop("batch_id"), run


def timely_alerts(envelopes: DataFrame, watchlist_lines: DataFrame, cardholders: DataFrame) -> DataFrame:
    """The fraud alerts that :func:`late_data_join` would raise over these tables if no row came late.

    Only records that may carry a listed card are parsed.
    """
    watchlist = silver_watchlist(bronze_watchlist(watchlist_lines))
    records = A.records_of_listed_cards(bronze_transactions(envelopes), watchlist)
    return A.fraud_card_alerts(silver_transactions(records), watchlist, cardholders)


def recover_late_alerts(expected: DataFrame, root: str) -> DataFrame:
    """Append to the alerts that :func:`late_data_join` stored under ``root`` every row of ``expected`` that they lack.

    ``expected`` are the fraud alerts of a batch join over the same input, late rows included (:func:`timely_alerts`). Rows are
    compared without ``alert_timestamp``, repeats counted: a row that is expected three times and stored once is appended twice. So a
    second run appends nothing, and one after a stop midway only what is still missing.
    Returns ``(alert_id, alert_rows, recovered_rows)`` of the repaired table.
    """
    spark, path = expected.sparkSession, os.path.join(root, "alerts")
    compared = [name for name in expected.columns if name != "alert_timestamp"]
    missing = expected.select(compared).exceptAll(spark.read.parquet(path).select(compared))
    missing.withColumn("alert_timestamp", F.current_timestamp()).select(expected.columns).write.mode("append").parquet(f"{path}/batch_id={RECOVERED}")
    return (
        spark.read.parquet(path).groupBy("alert_id").agg(F.count(F.lit(1)).alias("alert_rows"), F.count_if(F.col("batch_id") == RECOVERED).alias("recovered_rows"))
    )


def with_run_columns(df: DataFrame, run: StreamRun) -> DataFrame:
    """Attach the run's totals to each output row, for reports of a single run."""
    return df.withColumns(
        {
            "micro_batches": F.lit(len(run.batches)).cast("int"),
            "late_rows_dropped": F.lit(run.late_rows_dropped).cast("bigint"),
        }
    )
