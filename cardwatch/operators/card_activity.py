"""What a card's transactions show together: country changes, rapid use and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.monitoring import countable_amount
from cardwatch.operators.windows import WATERMARK_DELAY

SECOND = 1_000_000  # microseconds
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
ON_SITE = ("POS", "CONTACTLESS", "ATM")


def in_spans(events: DataFrame, at: Column, span: int, before: int) -> DataFrame:
    """``events`` cut into spans of time, so that a busy card is looked at by several tasks.

    Adds ``_at`` (microseconds), ``_span`` and ``_own``. Events of the last ``before``
    microseconds of a span are repeated in the next one, where ``_own`` is false: every
    event finds all that came up to ``before`` earlier in its own span.
    """
    spans = F.sequence(F.floor(F.col("_at") / span), F.floor((F.col("_at") + before) / span))
    return (
        events.withColumn("_at", F.unix_micros(at))
        .withColumn("_span", F.explode(spans))
        .withColumn("_own", F.col("_span") == F.floor(F.col("_at") / span))
    )


def card_country_hops(timed: DataFrame, within: int = HOUR) -> DataFrame:
    """Consecutive on-site uses of a card in two countries, at most ``within`` microseconds apart.

    A transaction counts once, by the first of its records; retries and reversals change nothing.
    Countries are compared without regard to case and surrounding blanks.
    """
    on_site = timed.where(F.col("payment_channel").isin(*ON_SITE) & F.col("event_time").isNotNull() & F.col("country").rlike(r"(?U)\S"))
    record = F.struct("kafka_timestamp", "kafka_partition", "kafka_offset", "event_time", "country")
    uses = on_site.groupBy("card_number", "transaction_id").agg(F.min(record).alias("r")).select("card_number", "transaction_id", "r.event_time", "r.country")
    in_order = Window.partitionBy("card_number", "_span").orderBy("_at", "transaction_id")
    place = F.lower(F.regexp_replace("country", r"(?U)^\s+|\s+$", ""))
    earlier = F.lag(F.struct("transaction_id", "country", "event_time", "_at", "_place")).over(in_order)
    pairs = in_spans(uses, F.col("event_time"), 24 * HOUR, within).withColumn("_place", place).withColumn("_from", earlier)
    apart = F.col("_at") - F.col("_from._at")
    return pairs.where(F.col("_own") & (F.col("_place") != F.col("_from._place")) & (apart <= within)).select(
        "card_number",
        F.col("_from.transaction_id").alias("from_transaction_id"),
        F.col("transaction_id").alias("to_transaction_id"),
        F.col("_from.country").alias("from_country"),
        F.col("country").alias("to_country"),
        F.col("_from.event_time").alias("from_time"),
        F.col("event_time").alias("to_time"),
        (apart / SECOND).alias("seconds_apart"),
    )


def marked_uses(uses: DataFrame, min_uses: int = 3, within: int = 10 * MINUTE) -> DataFrame:
    """``uses (card_number, transaction_id, used_at, known)`` with ``known`` and ``alert`` set anew.

    A use is rapid if its card has ``min_uses`` uses in the ``within`` microseconds up to it.
    Rapid uses that follow each other within that time are one burst; ``alert`` marks its first.
    ``known`` says that a use is rapid, and coming in that it was so in an earlier update:
    a burst with such a use has been alerted before.
    """
    card = Window.partitionBy("card_number", "_span")
    recent = F.count(F.lit(1)).over(card.orderBy("_at").rangeBetween(-within, 0))
    rapid = in_spans(uses, F.col("used_at"), HOUR, 2 * within).withColumn("_rapid", F.col("known") | (recent >= min_uses))
    in_order = card.orderBy("_at", "transaction_id")
    last_rapid = F.max(F.when(F.col("_rapid"), F.col("_at"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("_rapid") & (F.col("_last").isNull() | (F.col("_at") - F.col("_last") > within))
    burst = F.count_if("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    alerted = F.max("known").over(Window.partitionBy("card_number", "_span", "_burst"))
    return (
        rapid.withColumn("_last", last_rapid)
        .withColumn("_starts", starts)
        .withColumn("_burst", burst)
        .withColumn("_alerted", alerted)
        .where("_own")
        .select("card_number", "transaction_id", "used_at", F.col("_rapid").alias("known"), (F.col("_starts") & ~F.col("_alerted")).alias("alert"))
    )


def velocity_alerts(marked: DataFrame, within: int = 10 * MINUTE) -> DataFrame:
    """One row per use that :func:`marked_uses` marks with ``alert``: the card's uses in the time up to it."""
    first = marked.where("alert").select("card_number", F.col("used_at").alias("alert_time"), F.floor(F.unix_micros("used_at") / HOUR).alias("_span"))
    near = in_spans(marked.select("card_number", "transaction_id", "used_at"), F.col("used_at"), HOUR, within)
    before = F.unix_micros("alert_time") - F.col("_at")
    return (
        first.join(near, ["card_number", "_span"])
        .where(before.between(0, within))
        .groupBy("card_number", "alert_time")
        .agg(F.count(F.lit(1)).alias("uses"), F.array_sort(F.collect_list("transaction_id")).alias("transaction_ids"))
    )


def card_sessions(timed: DataFrame, gap: str = "30 minutes", delay: str = WATERMARK_DELAY) -> DataFrame:
    """A card's transactions as sessions, each ending ``gap`` after its last one.

    On a stream a session is emitted once, when a watermark of ``delay`` has passed its end;
    until then a late transaction can join two sessions into one.
    """
    if timed.isStreaming:
        timed = timed.withWatermark("event_time", delay)
    return (
        timed.where(F.col("event_time").isNotNull())
        .groupBy("card_number", F.session_window("event_time", gap).alias("s"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum(countable_amount(F.col("amount"))).alias("total_amount"))
        .select("card_number", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "transactions", "total_amount")
    )
