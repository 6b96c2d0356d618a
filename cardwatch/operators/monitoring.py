"""Monitoring-page queries over transactions, alerts and customers.

All are batch aggregations. Each groups first and joins aggregated rows, so
hot merchants and customers are combined map-side before any shuffle; the
only unpartitioned steps (shares, top-k ranks) run on already aggregated rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.parsing import event_time
from cardwatch.operators.cardholders import current_cardholders
from cardwatch.schemas import HIGH_VALUE_ALERT_TYPE

AMOUNT_EDGES = (0, 25, 50, 100, 250)
HIGH_RISK_THRESHOLD = 80
TOP_K = 10
APPROX_RSD = 0.01  # relative standard deviation of the HyperLogLog++ sketches
SKETCH_BITS = 14  # sketches of 2^14 registers have a relative standard deviation of about 0.8%


def countable_amount(amount: Column) -> Column:
    """The amount, or NULL when it is NaN, so sums and means skip NULL and NaN alike."""
    return F.when(~F.isnan(amount), amount)


def _amount_sum(name: str = "total_amount", zero_when_empty: bool = False) -> Column:
    total = F.sum(countable_amount(F.col("amount")))
    return (F.coalesce(total, F.lit(0.0)) if zero_when_empty else total).alias(name)


def _rows(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def _share(count_col: str) -> Column:
    """This row's count over the total of all (already aggregated) rows."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def volume_counters(silver: DataFrame, approx: bool = False) -> DataFrame:
    """Transactions, total and mean amount, distinct customers; one row."""
    distinct = (
        F.approx_count_distinct("customer_id", APPROX_RSD) if approx else F.count_distinct("customer_id")
    )
    return silver.agg(
        _rows("transactions"),
        _amount_sum(),
        F.avg(countable_amount(F.col("amount"))).alias("avg_amount"),
        distinct.alias("distinct_customers"),
    )


def active_alert_counters(fraud: DataFrame, high_value: DataFrame, as_of: datetime | str) -> DataFrame:
    """Alerts of each type whose transaction time lies in (as_of - 24 hours, as_of]; one row."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr("INTERVAL 24 HOURS")
    times = fraud.select(F.lit(True).alias("is_fraud"), F.col("transaction_timestamp").alias("t")).unionByName(
        high_value.select(F.lit(False).alias("is_fraud"), event_time(F.col("transaction_timestamp")).alias("t"))
    )
    in_range = (F.col("t") > start) & (F.col("t") <= end)
    return times.where(in_range).agg(
        F.count_if("is_fraud").alias("fraud_alerts"),
        F.count_if(~F.col("is_fraud")).alias("high_value_alerts"),
    )


def alert_severity(fraud: DataFrame) -> DataFrame:
    return fraud.groupBy("risk_level").agg(_rows("alerts"))


def alert_distribution(high_value: DataFrame, fraud: DataFrame) -> DataFrame:
    types = high_value.select("alert_type").unionByName(fraud.select("alert_type"))
    return types.groupBy("alert_type").agg(_rows("alerts")).withColumn("share", _share("alerts"))


def merchant_category_volume(silver: DataFrame) -> DataFrame:
    return silver.groupBy("merchant_category").agg(_rows("transactions"), _amount_sum())


def payment_channel_breakdown(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("payment_channel")
        .agg(_rows("transactions"), _amount_sum())
        .withColumn("share", _share("transactions"))
    )


def international_vs_domestic(silver: DataFrame) -> DataFrame:
    label = (
        F.when(F.col("is_international"), "international")
        .when(~F.col("is_international"), "domestic")
        .otherwise("unknown")
    )
    return silver.groupBy(label.alias("label")).agg(_rows("transactions"), _amount_sum())


def amount_bucket(amount: Column, edges: tuple[float, ...] = AMOUNT_EDGES) -> Column:
    """Histogram bucket label: ``negative``, ``lo-hi`` for [lo, hi), ``last+``, or ``null``."""
    label = F.when(amount.isNull() | F.isnan(amount), "null").when(amount < edges[0], "negative")
    for lo, hi in zip(edges, edges[1:]):
        label = label.when(amount < hi, f"{lo}-{hi}")
    return label.otherwise(f"{edges[-1]}+")


def amount_distribution(silver: DataFrame, edges: tuple[float, ...] = AMOUNT_EDGES) -> DataFrame:
    return silver.groupBy(amount_bucket(F.col("amount"), edges).alias("bucket")).agg(
        _rows("transactions"), _amount_sum()
    )


def _top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank (a top-k, then ranks on k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_merchants(silver: DataFrame, k: int = TOP_K) -> DataFrame:
    per_merchant = (
        silver.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.min("merchant_name").alias("merchant_name"), _rows("transactions"), _amount_sum(zero_when_empty=True))
    )
    return _top(per_merchant, [F.desc("total_amount"), F.asc("merchant_id")], k).select(
        "rank", "merchant_id", "merchant_name", "transactions", "total_amount"
    )


def fraud_hotspots(fraud: DataFrame) -> DataFrame:
    return fraud.groupBy("transaction_country", "transaction_city").agg(
        _rows("alerts"), _amount_sum(), F.count_distinct("card_number").alias("distinct_cards")
    )


def top_watchlist_matches(fraud: DataFrame, k: int = TOP_K) -> DataFrame:
    per_id = fraud.groupBy("watchlist_id").agg(
        _rows("alerts"), F.count_distinct("transaction_id").alias("distinct_transactions")
    )
    return _top(per_id, [F.desc("alerts"), F.asc("watchlist_id")], k).select(
        "rank", "watchlist_id", "alerts", "distinct_transactions"
    )


def device_alerts(fraud: DataFrame, approx: bool = False) -> DataFrame:
    """Alerts and distinct cards per device.

    The approximate count takes sketches that grow with the cards they hold: most devices have
    few, and ``approx_count_distinct`` would take its full 26 KB for each of them. The cards are
    hashed, as the sketches skip empty texts.
    """
    card = F.when(F.col("card_number").isNotNull(), F.xxhash64("card_number"))
    cards = F.hll_sketch_estimate(F.hll_sketch_agg(card, SKETCH_BITS)) if approx else F.count_distinct("card_number")
    return fraud.groupBy("device_id").agg(_rows("alerts"), cards.alias("distinct_cards"))


def epoch_floor(ts: Column, micros: int) -> Column:
    """``ts`` floored to a multiple of ``micros`` since the epoch; NULL stays NULL.

    (``window()`` would drop NULL times, which here form a bucket of their own.)
    """
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def fraud_alerts_over_time(fraud: DataFrame, grain_seconds: int = 3600) -> DataFrame:
    """Alerts per event-time bucket of ``grain_seconds``, aligned to the epoch (UTC
    hours by default, whatever the session time zone); NULL times form one NULL bucket."""
    bucket = epoch_floor(F.col("transaction_timestamp"), grain_seconds * 1_000_000)
    return (
        fraud.select(bucket.alias("hour"), "alert_id")
        .groupBy("hour")
        .agg(_rows("alerts"), F.count_distinct("alert_id").alias("distinct_alert_ids"))
    )


def risk_score_distribution(cardholders: DataFrame) -> DataFrame:
    band = (F.floor(F.col("risk_score") / 10) * 10).cast("int")
    return current_cardholders(cardholders).groupBy(band.alias("band")).agg(_rows("customers"))


def _alerts_per_customer(alerts: DataFrame, name: str) -> DataFrame:
    return alerts.groupBy("customer_id").agg(_rows(name))


def high_risk_customers(
    cardholders: DataFrame, fraud: DataFrame, high_value: DataFrame, threshold: int = HIGH_RISK_THRESHOLD
) -> DataFrame:
    risky = current_cardholders(cardholders).where(F.col("risk_score") >= threshold)
    return (
        risky.join(_alerts_per_customer(fraud, "fraud_alerts"), "customer_id", "left")
        .join(_alerts_per_customer(high_value, "high_value_alerts"), "customer_id", "left")
        .select(
            "customer_id",
            F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
            "risk_score",
            F.coalesce("fraud_alerts", F.lit(0)).cast("bigint").alias("fraud_alerts"),
            F.coalesce("high_value_alerts", F.lit(0)).cast("bigint").alias("high_value_alerts"),
        )
    )


def customer_segments(cardholders: DataFrame, silver: DataFrame) -> DataFrame:
    per_customer = silver.groupBy("customer_id").agg(_rows("transactions"), _amount_sum("amount_sum"))
    return (
        current_cardholders(cardholders)
        .join(per_customer, "customer_id", "left")
        .groupBy("customer_segment")
        .agg(
            _rows("customers"),
            F.avg("risk_score").alias("avg_risk_score"),
            F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
            F.coalesce(F.sum("amount_sum"), F.lit(0.0)).alias("total_amount"),
        )
    )


def customer_transaction_summary(silver: DataFrame, high_value: DataFrame, fraud: DataFrame) -> DataFrame:
    times = silver.where(F.col("customer_id").isNotNull()).withColumn(
        "event_time", event_time(F.col("transaction_timestamp"))
    )
    per_customer = times.groupBy("customer_id").agg(
        _rows("transactions"),
        _amount_sum(zero_when_empty=True),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return (
        per_customer.join(_alerts_per_customer(high_value, "high_value_alerts"), "customer_id", "left")
        .join(_alerts_per_customer(fraud, "fraud_alerts"), "customer_id", "left")
        .select(
            "customer_id",
            "transactions",
            "total_amount",
            "first_event_time",
            "last_event_time",
            F.coalesce("high_value_alerts", F.lit(0)).cast("bigint").alias("high_value_alerts"),
            F.coalesce("fraud_alerts", F.lit(0)).cast("bigint").alias("fraud_alerts"),
        )
    )


def merchant_alert_rates(silver: DataFrame, over_limit_rows: DataFrame, fraud: DataFrame) -> DataFrame:
    """Per merchant: transactions, alerts of each type and their rate.

    ``over_limit_rows`` are the high-value matches before projection to alerts
    (they still carry ``merchant_id``).
    """
    tx = silver.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(_rows("transactions"))
    hv = over_limit_rows.groupBy("merchant_id").agg(_rows("high_value_alerts"))
    fr = fraud.groupBy("merchant_id").agg(_rows("fraud_alerts"))
    hv_n = F.coalesce("high_value_alerts", F.lit(0)).cast("bigint")
    fr_n = F.coalesce("fraud_alerts", F.lit(0)).cast("bigint")
    return (
        tx.join(hv, "merchant_id", "left")
        .join(fr, "merchant_id", "left")
        .select(
            "merchant_id",
            "transactions",
            hv_n.alias("high_value_alerts"),
            fr_n.alias("fraud_alerts"),
            ((hv_n + fr_n) / F.col("transactions")).alias("alert_rate"),
        )
    )


def unknown_customer_transactions(silver: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Per customer id missing from the cardholder snapshot (exact text): rows and amount.

    Transactions are aggregated per customer first, so the anti-join sees one
    row per customer id.
    """
    per_customer = silver.groupBy("customer_id").agg(_rows("transactions"), _amount_sum())
    known = cardholders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return per_customer.join(known, "customer_id", "left_anti")


def common_purchase_points(timed: DataFrame, silver_watchlist: DataFrame) -> DataFrame:
    """Merchants where cards were used before they were listed: where card data may have been stolen.

    A card counts once per merchant, by its first use there; its listing time is
    the earliest of its watchlist entries. Hot merchants are combined before the join.
    """
    listed = (
        silver_watchlist.where(F.col("effective_from").isNotNull() & F.col("watchlist_id").isNotNull())
        .groupBy(F.col("watchlist_id").alias("card_number"))
        .agg(F.min("effective_from").alias("listed_at"))
    )
    uses = timed.groupBy("merchant_id", "card_number").agg(F.min("event_time").alias("first_used"))
    return (
        uses.join(listed, "card_number", "left")
        .groupBy("merchant_id")
        .agg(_rows("cards"), F.count_if(F.col("first_used") < F.col("listed_at")).alias("later_listed_cards"))
        .where("later_listed_cards > 0")
        .withColumn("later_listed_share", F.col("later_listed_cards") / F.col("cards"))
    )


def alert_rollup(over_limit_rows: DataFrame, fraud: DataFrame) -> DataFrame:
    """Alerts, customers and amount in total (level 0), per alert type (1), country (2) and city (3).

    Columns that a level doesn't group by are NULL; ``level`` tells them from a missing country
    or city. ``over_limit_rows`` are the high-value matches with all columns of their transaction.
    Alerts are first added up per customer and city, so the subtotals are made from few rows.
    """
    place = ["alert_type", "country", "city"]
    high_value = over_limit_rows.select(F.lit(HIGH_VALUE_ALERT_TYPE).alias("alert_type"), "country", "city", "customer_id", "amount")
    alerts = high_value.unionByName(
        fraud.select("alert_type", F.col("transaction_country").alias("country"), F.col("transaction_city").alias("city"), "customer_id", "amount")
    )
    per_customer = alerts.groupBy(*place, "customer_id").agg(_rows("alerts"), _amount_sum())
    # a column left out sets its bit, the last column's being the lowest
    level = F.lit(3) - F.bit_count(F.grouping_id())
    return (
        per_customer.groupingSets([[], place[:1], place[:2], place], *place)
        .agg(level.cast("int").alias("level"), F.sum("alerts").alias("alerts"), F.count_distinct("customer_id").alias("customers"), F.sum("total_amount").alias("total_amount"))
        .select("level", *place, "alerts", "customers", "total_amount")
    )
