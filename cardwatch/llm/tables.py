"""Intermediate tables in the cluster's shared folder, and numbering without one big sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.joins import shuffled
from cardwatch.session import work_root

# A table is broadcast only up to this size, counted and not estimated.
BROADCAST_BYTES = 64 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read back.

    Later steps read the files, so nothing upstream is computed twice and a lost
    executor costs only the tasks it was running.
    """
    path = f"{work_root(df.sparkSession, 'llm')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_bounded(table: DataFrame, row_bytes: Column) -> DataFrame:
    """Mark a stored table for broadcast if its rows, ``row_bytes`` each, sum to at most :data:`BROADCAST_BYTES`, else for a shuffle."""
    total = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if total <= BROADCAST_BYTES else shuffled(table)


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` gaplessly from 0 in column ``name``.

    A group may hold most of the table: its rows are spread over hashed buckets,
    numbered there in ``order``, and shifted by the rows of the buckets before.
    ``df`` is read twice, so pass a stored table.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spread.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select(F.col(group).alias("_group"), F.col("_bucket").alias("_start_bucket"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        spread.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_start_bucket")))
        .withColumn(name, F.col("_start") + F.col("_row"))
        .drop("_bucket", "_row", "_group", "_start_bucket", "_start")
    )
