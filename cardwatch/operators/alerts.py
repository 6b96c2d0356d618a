"""Gold layer: high-value and watchlist alerts and views over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.identity import customer_name, fraud_alert_id, high_value_alert_id
from cardwatch.functions.parsing import event_time
from cardwatch.functions.clock import processing_time
from cardwatch.operators.cardholders import known_customer_ids
from cardwatch.operators.joins import broadcast_if_small, join_small
from cardwatch.schemas import (
    FRAUD_ALERT_COLUMNS,
    FRAUD_ALERT_TYPE,
    HIGH_VALUE_ALERT_COLUMNS,
    HIGH_VALUE_ALERT_TYPE,
)

DEFAULT_WATERMARK = "5 minutes"


def _contacts(cardholders: DataFrame, *extra: str) -> DataFrame:
    return cardholders.select(
        "customer_id",
        F.col("email").alias("customer_email"),
        customer_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        *extra,
    )


def over_limit(silver: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Silver rows joined to every cardholder row of their customer where
    ``amount > transaction_limit`` (strict; NULLs never qualify, NaN always does).

    An equi-join on ``customer_id`` with the comparison as a filter. The
    cardholder side is broadcast only when its measured row count is under the
    bound (:mod:`cardwatch.operators.joins`); otherwise both sides shuffle and
    adaptive execution splits the partitions of hot customers.
    """
    contacts = _contacts(cardholders, "transaction_limit")
    return join_small(silver, contacts, "customer_id").where(F.col("amount") > F.col("transaction_limit"))


def high_value_alerts(silver: DataFrame, cardholders: DataFrame, now: Column | None = None) -> DataFrame:
    """One alert per (transaction row, cardholder row) whose amount exceeds the limit."""
    return (
        over_limit(silver, cardholders)
        .select(
            high_value_alert_id(F.col("transaction_id")).alias("alert_id"),
            F.lit(HIGH_VALUE_ALERT_TYPE).alias("alert_type"),
            processing_time(now).alias("alert_timestamp"),
            "transaction_id",
            "customer_id",
            "customer_email",
            "customer_name",
            F.col("amount").alias("transaction_amount"),
            "transaction_limit",
            "currency",
            "merchant_name",
            "merchant_category",
            "transaction_type",
            "payment_channel",
            "city",
            "country",
            "is_international",
            "transaction_timestamp",
            "status",
        )
        .select(*HIGH_VALUE_ALERT_COLUMNS)
    )


def _watchlist_side(silver_watchlist: DataFrame) -> DataFrame:
    return silver_watchlist.select(
        "watchlist_id",
        "watch_type",
        F.col("status").alias("watchlist_status"),
        "risk_level",
        "action",
        "reason_code",
        "reason_description",
        F.col("effective_from").alias("watchlist_effective_from"),
        "reported_by",
        F.col("city").alias("watchlist_city"),
        F.col("country").alias("watchlist_country"),
    )


def _card_in_text(value: Column) -> Column:
    """The card number that a JSON payload can have, found without parsing it; empty where only parsing can tell.

    Text without a backslash holds every name and string as it is. If the name occurs once
    there, followed by a string, then no other card number can be parsed from it.
    """
    name = '"card_number"'
    rest = F.substring_index(value, name, -1)
    once = F.octet_length(F.substring_index(value, name, 1)) + F.octet_length(rest) + len(name) == F.octet_length(value)
    return F.when(once & ~F.contains(value, F.lit("\\")), F.regexp_extract(rest, r'^\s*:\s*"([^"]*)"', 1)).otherwise("")


def records_of_listed_cards(bronze: DataFrame, silver_watchlist: DataFrame) -> DataFrame:
    """Bronze records without those whose card is surely on no watchlist row.

    Parsing a payload costs many times more than finding its card in the text, and few cards are
    listed. Too many listed ids to broadcast leave the records as they are.
    """
    ids = silver_watchlist.select(F.col("watchlist_id").alias("_listed_id")).where(F.col("_listed_id").isNotNull())
    unsure = silver_watchlist.sparkSession.range(1).select(F.lit("").alias("_listed_id"))
    listed = broadcast_if_small(ids.union(unsure).distinct())
    return bronze if listed is None else bronze.join(listed, _card_in_text(F.col("value")) == F.col("_listed_id"), "left_semi")


def _only_listed_cards(tx: DataFrame, wl: DataFrame) -> DataFrame:
    """Transactions whose card number is a watchlist id (a semi-join reduction).

    The distinct ids are narrow and few next to the transactions. When their
    measured count is under the broadcast bound they are broadcast, so the
    transactions are filtered where they are read and only candidate matches
    are shuffled into the full join.
    """
    ids = wl.select(F.col("watchlist_id").alias("_listed_id")).where(F.col("_listed_id").isNotNull()).distinct()
    listed = broadcast_if_small(ids)
    if listed is None:
        return tx  # too many ids to broadcast: the full join alone is cheaper than a second shuffle
    return tx.join(listed, tx["card_number"] == listed["_listed_id"], "left_semi")


def watchlist_matches(
    silver: DataFrame,
    silver_watchlist: DataFrame,
    active_only: bool = False,
    effective_only: bool = False,
    validity: str | None = None,
    watermark: str | None = DEFAULT_WATERMARK,
    salt_buckets: int = 1,
) -> DataFrame:
    """Transactions joined to watchlist rows on ``card_number = watchlist_id`` (exact text).

    By default status, watch type and effective date never restrict a match.
    ``active_only`` keeps entries whose status is ``ACTIVE``; ``effective_only``
    keeps entries already effective at the transaction's event time;
    ``validity`` (an interval such as ``"7 days"``) keeps transactions within
    that interval after the entry takes effect, both ends included, which lets
    a streaming join drop state older than the interval plus the watermarks.

    On streams both sides are watermarked by ``watermark`` on their event times.

    ``salt_buckets > 1`` spreads each card over that many join partitions: a
    transaction takes a bucket from a hash of its record position, and each
    watchlist row is repeated once per bucket. A stream-stream join keeps its
    state per join key with no adaptive re-planning, so without salt a card
    carrying a large share of all transactions would hold all of them in one
    state partition. The matches are the same.
    """
    tx = silver.withColumn("transaction_timestamp", event_time(F.col("transaction_timestamp")))
    wl = _watchlist_side(silver_watchlist)
    if watermark and tx.isStreaming:
        tx = tx.withWatermark("transaction_timestamp", watermark)
    if watermark and wl.isStreaming:
        wl = wl.withWatermark("watchlist_effective_from", watermark)
    if not tx.isStreaming:
        tx = _only_listed_cards(tx, wl)
    if salt_buckets > 1:
        tx = tx.withColumn("_tx_salt", F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(salt_buckets)))
        wl = wl.withColumn("_wl_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salt_buckets - 1).cast("bigint"))))
    cond = tx["card_number"] == wl["watchlist_id"]
    if salt_buckets > 1:
        cond = cond & (tx["_tx_salt"] == wl["_wl_salt"])
    ts, eff = tx["transaction_timestamp"], wl["watchlist_effective_from"]
    if active_only:
        cond = cond & (wl["watchlist_status"] == "ACTIVE")
    if effective_only or validity:
        cond = cond & (eff <= ts)
    if validity:
        cond = cond & (ts <= eff + F.expr(f"INTERVAL {validity}"))
    joined = tx.join(wl, cond, "inner")
    return joined.drop("_tx_salt", "_wl_salt") if salt_buckets > 1 else joined


def fraud_card_alerts(
    silver: DataFrame,
    silver_watchlist: DataFrame,
    cardholders: DataFrame,
    now: Column | None = None,
    active_only: bool = False,
    effective_only: bool = False,
    validity: str | None = None,
    watermark: str | None = DEFAULT_WATERMARK,
    salt_buckets: int = 1,
) -> DataFrame:
    """One alert per (transaction, watchlist row, cardholder row) triple.

    A watchlist hit whose customer is not in the cardholder snapshot raises no
    alert; repeats on any side multiply rows, so ``alert_id`` is not a key.
    """
    matches = watchlist_matches(
        silver, silver_watchlist, active_only, effective_only, validity, watermark, salt_buckets
    )
    return (
        join_small(matches, _contacts(cardholders), "customer_id")
        .select(
            fraud_alert_id(F.col("transaction_id"), F.col("watchlist_id")).alias("alert_id"),
            F.lit(FRAUD_ALERT_TYPE).alias("alert_type"),
            processing_time(now).alias("alert_timestamp"),
            "transaction_id",
            "customer_id",
            "customer_email",
            "customer_name",
            "card_number",
            "amount",
            "currency",
            "merchant_id",
            "merchant_name",
            "merchant_category",
            "transaction_type",
            "payment_channel",
            "device_id",
            F.col("city").alias("transaction_city"),
            F.col("country").alias("transaction_country"),
            "transaction_timestamp",
            "watchlist_id",
            "watch_type",
            "risk_level",
            "action",
            "reason_code",
            "reason_description",
            "watchlist_effective_from",
            "reported_by",
            "watchlist_city",
            "watchlist_country",
        )
        .select(*FRAUD_ALERT_COLUMNS)
    )


def watchlist_card_matches(silver: DataFrame, watchlist_entries: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Every transaction-to-watchlist-line match before the customer join.

    ``watchlist_entries`` are normalised watchlist rows that still carry
    ``source_file`` and ``line_number``. ``customer_known`` flags whether the
    cardholder snapshot holds the transaction's customer; unknown customers
    raise no fraud alert.
    """
    wl = watchlist_entries.select("source_file", "line_number", "watchlist_id", "status")
    tx = _only_listed_cards(
        silver.select("kafka_partition", "kafka_offset", "transaction_id", "card_number", "customer_id"), wl
    )
    known = known_customer_ids(cardholders).withColumn("customer_known", F.lit(True))
    return (
        tx.join(wl, tx["card_number"] == wl["watchlist_id"], "inner")
        .join(known, "customer_id", "left")
        .select(
            "kafka_partition",
            "kafka_offset",
            "source_file",
            "line_number",
            "transaction_id",
            "card_number",
            "customer_id",
            "watchlist_id",
            "status",
            F.coalesce(F.col("customer_known"), F.lit(False)).alias("customer_known"),
        )
    )


def distinct_fraud_alerts(fraud: DataFrame) -> DataFrame:
    """One row per ``alert_id`` with the number of alert rows it stands for."""
    return fraud.groupBy("alert_id").agg(
        F.count(F.lit(1)).alias("alert_rows"),
        F.max("transaction_id").alias("transaction_id"),
        F.max("watchlist_id").alias("watchlist_id"),
        F.max("customer_id").alias("customer_id"),
    )


def all_alerts(high_value: DataFrame, fraud: DataFrame) -> DataFrame:
    """Both alert outputs in one shape, one row per input row."""
    common = ["alert_id", "alert_type", "transaction_id", "customer_id", "customer_email"]
    hv = high_value.select(
        *common,
        F.col("transaction_amount").alias("amount"),
        "currency",
        "merchant_name",
        event_time(F.col("transaction_timestamp")).alias("event_time"),
    )
    fr = fraud.select(
        *common, "amount", "currency", "merchant_name", F.col("transaction_timestamp").alias("event_time")
    )
    return hv.unionByName(fr)


def unmatched_watchlist_entries(silver_watchlist: DataFrame, silver: DataFrame) -> DataFrame:
    """Watchlist ids that equal no card number of any transaction.

    Transaction cards are first reduced to listed ones (a broadcast semi-join
    when the ids are few enough) and de-duplicated with a map-side partial
    step, so the anti-join sees one row per matched card.
    """
    listed_cards = _only_listed_cards(silver.select("card_number"), silver_watchlist)
    cards = listed_cards.select(F.col("card_number").alias("watchlist_id")).distinct()
    return (
        silver_watchlist.where(F.col("watchlist_id").isNotNull())
        .join(cards, "watchlist_id", "left_anti")
        .groupBy("watchlist_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("source_file").alias("files"),
            F.array_sort(F.collect_set("watch_type")).alias("watch_types"),
        )
    )


def _usable_address() -> Column:
    return F.when(F.col("customer_email").rlike(r"(?U)\S"), F.col("customer_email"))


def one_address_per_alert(alerts: DataFrame) -> DataFrame:
    """The rows of each ``alert_id`` with the address that :func:`alert_dedup_feed` chooses; NULL where none is usable."""
    chosen = alerts.groupBy("alert_id").agg(F.min(_usable_address()).alias("_address"))
    same = F.col("_address").isNull() | (_usable_address() == F.col("_address"))
    return alerts.join(chosen, "alert_id").where(same).withColumn("customer_email", F.col("_address")).drop("_address")


def alert_dedup_feed(alerts: DataFrame) -> DataFrame:
    """One row per ``alert_id`` of :func:`all_alerts` rows, with the number of rows it stands for.

    The recipient is the least usable address of its rows, so every rerun and retry
    writes to the same one; the other columns come from a row with that address.
    """
    usable = _usable_address()
    rest = ["alert_type", "transaction_id", "customer_id", "amount", "currency", "merchant_name", "event_time"]
    chosen = F.min(F.struct(usable.isNull().alias("unusable"), usable.alias("customer_email"), *rest)).alias("row")
    return (
        alerts.groupBy("alert_id")
        .agg(F.count(F.lit(1)).alias("alert_rows"), chosen)
        .select("alert_id", "row.alert_type", "alert_rows", "row.customer_email", *(f"row.{c}" for c in rest[1:]))
    )
