"""Running one streaming query as a triggered update and reporting what it did."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener, StreamingQueryProgress


# Keeps state on local disk, so that it may outgrow an executor's memory, and stores per micro-batch only what changed.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def stateful_streams(spark: SparkSession, count_rows: bool = True) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, in at most one partition per core.

    Every state partition writes files of its own in every micro-batch, however few rows it gets,
    so more of them than cores only add files. A stream with a checkpoint goes on as it began.
    Without ``count_rows`` their reports give 0 state rows, and each write saves a lookup of the row it may replace.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = STATE_STORE_CONF | {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": str(count_rows).lower(),
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass
class StreamRun:
    """Batches, rows written, rows dropped as late and state rows of one triggered run."""

    batches: list[int] = field(default_factory=list)
    rows_written: int = 0
    late_rows_dropped: int = 0
    state_rows: int = 0
    rows_read: int = 0
    observed: list[dict] = field(default_factory=list)
    state_batches: list[dict] = field(default_factory=list)

    def add(self, progress: StreamingQueryProgress) -> None:
        self.batches.append(progress.batchId)
        self.rows_read += max(int(progress.numInputRows or 0), 0)
        for op in progress.stateOperators or []:
            self.late_rows_dropped += int(op.numRowsDroppedByWatermark or 0)
            self.state_batches.append(
                {
                    "batch_id": progress.batchId,
                    "started_at": datetime.fromisoformat(progress.timestamp),
                    "operator": op.operatorName,
                    "state_rows": int(op.numRowsTotal or 0),
                    "state_bytes": int(op.memoryUsedBytes or 0),
                    "late_rows_dropped": int(op.numRowsDroppedByWatermark or 0),
                }
            )
        if progress.stateOperators:
            self.state_rows = sum(int(op.numRowsTotal or 0) for op in progress.stateOperators)
        for name, row in (progress.observedMetrics or {}).items():
            self.observed.append({"batch_id": progress.batchId, "name": name, **row.asDict()})


class _RunLog(StreamingQueryListener):
    """Adds every micro-batch to its run; a query itself remembers only its latest ones."""

    def __init__(self) -> None:
        self.runs: dict[str, StreamRun] = {}
        self.ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self._of(event.runId)

    def onQueryProgress(self, event) -> None:
        self._of(event.progress.runId).add(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._of(event.runId)
        self.ended[str(event.runId)].set()

    def _of(self, run_id) -> StreamRun:
        self.ended.setdefault(str(run_id), threading.Event())
        return self.runs.setdefault(str(run_id), StreamRun())


def run_queries(spark: SparkSession, starts: dict[str, Callable[[], StreamingQuery]], report_within: float = 300.0) -> dict[str, StreamRun]:
    """Start the triggered queries, wait for all of them, and total every micro-batch of each.

    Spark reports progress through a queue, so the last reports may arrive up to
    ``report_within`` seconds after a query has ended.
    """
    log = _RunLog()
    spark.streams.addListener(log)
    try:
        queries = {name: start() for name, start in starts.items()}
        for query in queries.values():
            query.awaitTermination()
        for name, query in queries.items():
            if not log.ended.setdefault(str(query.runId), threading.Event()).wait(report_within):
                raise TimeoutError(f"no final report of the streaming query {name}")
        return {name: log.runs[str(query.runId)] for name, query in queries.items()}
    finally:
        spark.streams.removeListener(log)


def run_available(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append") -> StreamRun:
    """Process everything available to ``df``'s sources into a Parquet table, then stop.

    The checkpoint records what was processed, so the next call continues with
    input that arrived since; a file sink commits output and offsets together.
    """
    writer = (
        df.observe("rows_written", F.count(F.lit(1)).alias("rows"))
        .writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    run = run_queries(df.sparkSession, {"table": writer.start})["table"]
    run.rows_written = sum(o["rows"] for o in run.observed if o["name"] == "rows_written")
    run.observed = [o for o in run.observed if o["name"] != "rows_written"]
    return run


def run_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> StreamRun:
    """Pass everything available to ``handle(batch, batch_id)``, then stop; ``rows_written`` counts the rows read."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    run = run_queries(df.sparkSession, {"batches": writer.start})["batches"]
    run.rows_written = run.rows_read
    return run
