"""Streams that remember a card's or a transaction's latest events for a limited time.

Each micro-batch is handled as a whole: what earlier ones stored is read, as far as it still
matters, and joined with the new rows. So Spark can split a busy card over several tasks. Results go to
one folder per micro-batch, which a replay of that micro-batch overwrites.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.card_activity import HOUR, MINUTE, marked_uses, velocity_alerts
from cardwatch.session import has_data_files, ship_package
from cardwatch.streaming.runs import StreamRun, run_batches
from cardwatch.streaming.upserts import read_deltas


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What micro-batches before ``batch_id`` wrote to ``path``."""
    if batch_id == 0 or not has_data_files(spark, path):
        return None
    return read_deltas(spark, path).where(F.col("batch_id") < batch_id)


def _newer_than(rows: DataFrame, time: str, age: int) -> DataFrame:
    """The rows at most ``age`` microseconds older than the newest."""
    newest = rows.agg(F.max(F.unix_micros(time))).first()[0]
    return rows.where(F.col(time) >= F.timestamp_micros(F.lit((newest or 0) - age)))


def raise_velocity_alerts(timed: DataFrame, root: str, min_uses: int = 3, within: int = 10 * MINUTE, delay: int = 5 * MINUTE) -> StreamRun:
    """Append to ``<root>/alerts`` one alert per burst of at least ``min_uses`` uses of a card within that many microseconds.

    ``timed`` is a stream of silver transactions with ``event_time``. A use is a transaction id of
    the card, at its earliest event time; those without one are left out. Uses are forgotten when
    they are older than the newest by ``delay`` and twice ``within``: no burst can go on from them.
    """
    spark, uses_path = timed.sparkSession, f"{root}/uses"

    def handle(batch: DataFrame, batch_id: int) -> None:
        uses = batch.where("event_time is not null").select("card_number", "transaction_id", F.col("event_time").alias("used_at"), F.lit(False).alias("known"))
        stored = _earlier(spark, uses_path, batch_id)
        if stored is not None:
            last = stored.where(F.col("batch_id") == batch_id - 1).drop("batch_id", "alert")
            uses = uses.unionByName(_newer_than(last, "used_at", delay + 2 * within))
        uses = uses.groupBy("card_number", "transaction_id").agg(F.min("used_at").alias("used_at"), F.max("known").alias("known"))
        marked_uses(uses, min_uses, within).write.mode("overwrite").parquet(f"{uses_path}/batch_id={batch_id}")
        marked = spark.read.parquet(f"{uses_path}/batch_id={batch_id}")
        velocity_alerts(marked, within).write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")

    return run_batches(timed.select("card_number", "transaction_id", "event_time"), handle, f"{root}/checkpoint")


def _first_seen(age: int):
    """Over rows sorted by transaction id and time, with an earlier pass first: which rows pass."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, passed_at = None, 0
        for batch in batches:
            times = pc.cast(batch["kafka_timestamp"], pa.int64()).to_pylist()
            keep = []
            for key, at, stored in zip(batch["transaction_id"].to_pylist(), times, batch["_stored"].to_pylist(), strict=True):
                passes = key != current or abs(at - passed_at) >= age
                if passes:
                    current, passed_at = key, at
                keep.append(passes and not stored)
            yield batch.filter(pa.array(keep, pa.bool_())).drop_columns(["_stored"])

    return rows


def pass_first_seen(silver: DataFrame, root: str, age: int = HOUR) -> StreamRun:
    """Append to ``<root>/table`` the rows whose transaction id has not passed in the ``age`` microseconds before.

    Rows go by broker time, then partition and offset. A dropped row doesn't prolong the time. Ids are
    forgotten when they passed longer ago than that. Each task reads its sorted rows once
    and remembers one id at a time, so repeats of one id take no memory, however many there are.
    """
    spark, table = silver.sparkSession, f"{root}/table"
    ship_package(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_stored", F.lit(False))
        stored = _earlier(spark, table, batch_id)
        if stored is not None:
            passed = _newer_than(stored, "kafka_timestamp", age).groupBy("transaction_id").agg(F.max("kafka_timestamp").alias("kafka_timestamp"))
            rows = rows.unionByName(passed.withColumn("_stored", F.lit(True)), allowMissingColumns=True)
        in_order = rows.repartition("transaction_id").sortWithinPartitions(
            "transaction_id", F.desc("_stored"), "kafka_timestamp", "kafka_partition", "kafka_offset"
        )
        in_order.mapInArrow(_first_seen(age), batch.schema).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return run_batches(silver, handle, f"{root}/checkpoint")
