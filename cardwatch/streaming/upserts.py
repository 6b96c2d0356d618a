"""Tables kept current by key: a streaming aggregation in update mode plus per-batch deltas.

Spark's state store holds the aggregated state of every key across
micro-batches (checkpointed with the query). Each micro-batch emits only the
keys it changed; they are written to ``<path>/batch_id=<n>`` (overwritten if
the batch is replayed, so a retry is idempotent). The current table is the
latest emitted row per key, resolved with a grouped ``max_by`` when read.

When deltas pile up, :func:`compact` writes the current rows to ``<path>/through=<n>``.
Readers take the newest such folder that is complete, and the deltas after it.
Its ``_SUCCESS`` file is the switch: a compaction stopped before it changes nothing.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import delivery as D
from cardwatch.operators import watchlist as WL
from cardwatch.session import has_data_files
from cardwatch.streaming.runs import StreamRun, run_batches


def _write_delta(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def upsert_stream(updates: DataFrame, path: str, checkpoint: str) -> StreamRun:
    """Run a streaming aggregation in update mode until its input is processed, writing deltas."""
    return run_batches(updates, _write_delta(path), checkpoint, "update")


def _folders(spark: SparkSession, path: str) -> tuple[int | None, list[int]]:
    """The last micro-batch in the newest complete compaction, and the micro-batches after it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder(path))]
    numbers = {kind: sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{kind}=")) for kind in ("through", "batch_id")}
    through = next((n for n in reversed(numbers["through"]) if fs.exists(folder(f"{path}/through={n}/_SUCCESS"))), None)
    return through, [n for n in numbers["batch_id"] if through is None or n > through]


def read_deltas(spark: SparkSession, path: str) -> DataFrame:
    """The rows that make up the table at ``path``, with the ``batch_id`` that wrote them last."""
    through, later = _folders(spark, path)
    parts = [] if through is None else [spark.read.parquet(f"{path}/through={through}").withColumn("batch_id", F.lit(through).cast("bigint"))]
    if later:
        deltas = spark.read.option("basePath", path).parquet(*(f"{path}/batch_id={n}" for n in later))
        parts.append(deltas.withColumn("batch_id", F.col("batch_id").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def current(spark: SparkSession, path: str, key: str, deltas_where: Column | None = None) -> DataFrame:
    """The latest emitted row per key across all deltas, or those that ``deltas_where`` selects."""
    deltas = read_deltas(spark, path)
    if deltas_where is not None:
        deltas = deltas.where(deltas_where)
    cols = [c for c in deltas.columns if c not in (key, "batch_id")]
    if not cols:
        return deltas.select(key).distinct()
    return (
        deltas.groupBy(key)
        .agg(F.max_by(F.struct(*cols), "batch_id").alias("row"))
        .select(key, *[F.col(f"row.{c}").alias(c) for c in cols])
    )


def compact(spark: SparkSession, path: str, key: str, run: StreamRun, rows_per_file: int = 1_000_000) -> tuple[int, int]:
    """Write the rows of the table at ``path`` afresh, in few files; returns how many files it is read from before and after.

    ``run`` is the merge that has just ended: its last micro-batch is done and will not be
    replayed, so later merges go on from here. Superseded folders stay, for readers that have
    opened them and for the table's owner to remove.
    """
    before = len(read_deltas(spark, path).inputFiles())
    through, later = _folders(spark, path)
    if later and run.batches and later[-1] <= max(run.batches):
        rows = current(spark, path, key)
        files = min(before, -(-rows.count() // rows_per_file) or 1)
        rows.repartition(files, key).write.mode("overwrite").parquet(f"{path}/through={later[-1]}")
    return before, len(read_deltas(spark, path).inputFiles())


def watchlist_current_updates(entries: DataFrame) -> DataFrame:
    """Streaming state per watchlist id (latest-arriving line wins, lines counted)."""
    return WL.watchlist_state(entries)


def watchlist_current_table(spark: SparkSession, path: str) -> DataFrame:
    return current(spark, path, "watchlist_id").select(
        "watchlist_id", "watch_type", "status", "risk_level", "action", "effective_from", "source_file", "entries"
    )


def merge_delivery_status(attempts: DataFrame, path: str, checkpoint: str) -> StreamRun:
    """Merge newly appended delivery attempts into the status table at ``path``, then stop.

    An attempt counts once however late it or its copies arrive: the ids merged so
    far are kept under ``path/attempts``, one folder per micro-batch. A replayed
    micro-batch ignores and replaces what its first try wrote.
    """
    states, merged = os.path.join(path, "states"), os.path.join(path, "attempts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = D.unique_attempts(batch)
        before = F.col("batch_id") < batch_id
        if has_data_files(spark, merged):
            new = new.join(read_deltas(spark, merged).where(before).select("attempt_id"), "attempt_id", "left_anti")
        # the log's own batch_id is not needed to merge, and would clash with the folder's
        new = new.drop("batch_id").persist()
        state = D.delivery_state(new, already_unique=True)
        if has_data_files(spark, states):
            stored = current(spark, states, "alert_id", before).join(new.select("alert_id").distinct(), "alert_id", "left_semi")
            state = D.merge_delivery_state(stored, new)
        _write_delta(states)(state, batch_id)
        _write_delta(merged)(new.select("attempt_id"), batch_id)
        new.unpersist()

    return run_batches(attempts, merge, checkpoint)


def delivery_status_table(spark: SparkSession, path: str) -> DataFrame:
    return D.status_from_state(current(spark, os.path.join(path, "states"), "alert_id"))


def compact_delivery_status(spark: SparkSession, path: str, run: StreamRun) -> tuple[int, int]:
    """:func:`compact` for the table of :func:`merge_delivery_status` and the attempt ids it keeps beside it."""
    compact(spark, os.path.join(path, "attempts"), "attempt_id", run)
    return compact(spark, os.path.join(path, "states"), "alert_id", run)
