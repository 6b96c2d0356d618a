"""Amount percentiles per merchant from hourly quantile sketches that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 800  # rank error below one percent


def hourly_summaries(timed: DataFrame) -> DataFrame:
    """One sketch of the amounts per ``period`` (merchant and event-time hour; NULL without event time).

    On a stream in update mode, new transactions change only the summaries of their own hours.
    """
    hour = F.timestamp_micros(F.unix_micros("event_time") - F.pmod(F.unix_micros("event_time"), F.lit(3_600_000_000)))
    amounts = timed.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    return amounts.groupBy(F.struct("merchant_id", hour.alias("hour")).alias("period")).agg(
        F.count(F.lit(1)).alias("transactions"), F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def merchant_amount_percentiles(summaries: DataFrame, since: str | None = None, until: str | None = None) -> DataFrame:
    """Transactions, median and 95th percentile of the amounts per merchant, from the summaries alone.

    ``since`` and ``until`` (exclusive) choose hours; without them all count, also those without a time.
    """
    if since is not None:
        summaries = summaries.where(F.col("period.hour") >= F.lit(since).cast("timestamp"))
    if until is not None:
        summaries = summaries.where(F.col("period.hour") < F.lit(until).cast("timestamp"))
    merged = summaries.groupBy("period.merchant_id").agg(
        F.sum("transactions").alias("transactions"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    quantile = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(share)) for name, share in (("median_amount", 0.5), ("p95_amount", 0.95))}
    return merged.select("merchant_id", "transactions", *(column.alias(name) for name, column in quantile.items()))
