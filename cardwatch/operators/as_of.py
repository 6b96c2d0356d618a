"""As-of join: each row meets the version of its key that was valid at the row's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.identity import high_value_alert_id
from cardwatch.operators.cardholders import current_cardholders

DAY = 86_400_000_000  # microseconds
_FIRST, _LAST = -(1 << 62), 1 << 62  # before and after every time


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, row_time: str, version_time: str, span: int = DAY) -> DataFrame:
    """``rows`` with a struct ``version``: of the ``versions`` with the same ``key``, the latest one not after the row.

    A row before all versions takes the earliest, one without a time the latest, and one
    with an unknown key NULL. Every version needs a time, and a key one version per time.

    Rows and versions of a key are put in order together, so no row meets versions that
    it doesn't take. Each key is cut into spans of ``span`` microseconds, which are ordered in
    separate tasks; a span starts with the version that was valid when the one before it ended.
    """
    micros = F.unix_micros(F.col(version_time))
    timed = rows.withColumn("_at", F.coalesce(F.unix_micros(F.col(row_time)), F.lit(_LAST))).withColumn("_span", F.floor(F.col("_at") / span))
    known = versions.where(F.col(key).isNotNull()).select(
        key, micros.alias("_at"), F.floor(micros / span).alias("_span"), F.struct(version_time, *(c for c in versions.columns if c not in (key, version_time))).alias("version")
    )
    # one row per key and span, however many rows fall into it
    used = timed.where(F.col(key).isNotNull()).select(key, "_span").distinct().withColumn("_used", F.lit(True))
    ends = known.groupBy(key, "_span").agg(F.min_by("version", "_at").alias("first"), F.max_by("version", "_at").alias("last"))
    whole = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = used.join(ends, [key, "_span"], "full").select(
        key,
        "_span",
        "_used",
        F.lit(_FIRST).alias("_at"),
        F.coalesce(F.last("last", True).over(before), F.first("first", True).over(whole)).alias("version"),
    )
    sides = timed.withColumn("_row", F.lit(1)).unionByName(
        known.unionByName(carried.where("_used").drop("_used")).withColumn("_row", F.lit(0)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(key, "_span").orderBy("_at", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sides.withColumn("version", F.last("version", True).over(so_far)).where("_row = 1").drop("_at", "_span", "_row")


def high_value_alerts_as_of(timed: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Transactions over the limit that their customer had when they happened.

    Of cardholder rows with the same customer and ``updated_at``, the one that
    :func:`current_cardholders` prefers counts.
    """
    one_each = current_cardholders(
        cardholders.where(F.col("customer_id").isNotNull()).withColumn("customer_id", F.struct("customer_id", F.col("updated_at").alias("since")))
    ).select("customer_id.customer_id", F.col("updated_at").alias("limit_updated_at"), "transaction_limit")
    rows = timed.select("kafka_partition", "kafka_offset", "transaction_id", "customer_id", F.col("amount").alias("transaction_amount"), "event_time")
    limit: Column = F.col("version.transaction_limit")
    return (
        as_of_join(rows.where("transaction_amount is not null"), one_each, "customer_id", "event_time", "limit_updated_at")
        .where(F.col("transaction_amount") > limit)
        .select(
            "kafka_partition",
            "kafka_offset",
            high_value_alert_id(F.col("transaction_id")).alias("alert_id"),
            "transaction_id",
            "customer_id",
            "transaction_amount",
            limit.alias("transaction_limit"),
            "version.limit_updated_at",
            "event_time",
        )
    )
