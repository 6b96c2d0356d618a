"""One job per report or table, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds the raw tables as ``<name>.parquet``: ``card_envelopes``
(captured Kafka records), ``cardholders``, ``watchlist_lines``,
``delivery_log`` and ``suppressed_recipients``. Every job derives its layers
from those tables afresh, so its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import alerts as A
from cardwatch.operators import amount_summaries as AS
from cardwatch.operators import as_of as AO
from cardwatch.operators import card_activity as CA
from cardwatch.operators import cardholders as CH
from cardwatch.operators import delivery as D
from cardwatch.operators import ingestion as IC
from cardwatch.operators import monitoring as M
from cardwatch.operators import notify as N
from cardwatch.operators import quality as Q
from cardwatch.operators import watchlist as WL
from cardwatch.operators import windows as W
from cardwatch.operators.bronze import bronze_transactions as bronze_from_envelopes
from cardwatch.operators.silver import silver_transactions as silver_from_bronze
from cardwatch.operators.silver import with_event_time
from cardwatch.plans.layers import Layers, MaterializedLayers
from cardwatch.schemas import (
    CARDHOLDER_SCHEMA,
    DELIVERY_LOG_SCHEMA,
    FRAUD_ALERT_TYPE,
    HIGH_VALUE_ALERT_TYPE,
    PAYLOAD_FIELDS,
    WATCHLIST_LINE_SCHEMA,
)
from cardwatch.session import work_root
from cardwatch.sources.kafka import replay_topic
from cardwatch.sources.tables import TableFolder
from cardwatch.streaming import card_activity as SC
from cardwatch.streaming import delivery as SD
from cardwatch.streaming import upserts as U
from cardwatch.streaming.pipeline import Lakehouse, StreamingPipeline

# Session setting naming a pipeline root: when set, reports read the silver and
# gold tables the streaming pipeline stored there instead of re-deriving them.
PIPELINE_ROOT_CONF = "cardwatch.pipeline.root"


def layers(spark: SparkSession, tables_dir: str) -> Layers:
    """The layers a report reads: stored pipeline tables when the session names a
    pipeline root (``cardwatch.pipeline.root``), else derived from the raw tables."""
    root = spark.conf.get(PIPELINE_ROOT_CONF, None)
    return MaterializedLayers(spark, tables_dir, root) if root else Layers(spark, tables_dir)


# The instant the "last 24 hours" and "last hour" monitoring widgets look back from.
DEFAULT_AS_OF = "2026-03-20T00:00:00Z"
# Validity of a watchlist entry after it takes effect, for the time-bounded match.
DEFAULT_VALIDITY = "7 days"


def _pipeline(spark: SparkSession, tables_dir: str, validity: str | None = None) -> StreamingPipeline:
    """A pipeline from empty state that reads the raw tables as file streams."""
    tables = TableFolder(spark, tables_dir)
    return StreamingPipeline(
        spark,
        work_root(spark, "refresh"),
        envelopes=tables.envelope_stream,
        watchlist_lines=lambda: tables.stream("watchlist_lines", WATCHLIST_LINE_SCHEMA).select("source_file", "line"),
        cardholders=tables.cardholders,
        validity=validity,
        count_state=False,
    )


def _refreshed(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A pipeline table: the stored one when the session names a pipeline root, else
    written now by one triggered update of the streams that lead to it."""
    root = spark.conf.get(PIPELINE_ROOT_CONF, None)
    if root:
        return spark.read.parquet(Lakehouse(spark, root).table_path(table))
    pipeline = _pipeline(spark, tables_dir)
    pipeline.run_once(table)
    return spark.read.parquet(pipeline.lake.table_path(table))


# Bronze and silver -----------------------------------------------------------

def bronze_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Kafka record of the card topic as text with its metadata."""
    return _refreshed(spark, tables_dir, "bronze_transactions")


def bronze_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank watchlist line: eleven text fields, rescued extras, source file."""
    return _refreshed(spark, tables_dir, "bronze_watchlist")


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed transactions with all four ids present, with Kafka lineage."""
    return _refreshed(spark, tables_dir, "silver_transactions")


def silver_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised watchlist rows."""
    return _refreshed(spark, tables_dir, "silver_watchlist")


def expectation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed and failed counts per data-quality rule, scored before dropping."""
    return Q.expectation_metrics(layers(spark, tables_dir).parsed_transactions)


def rejected_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the silver layer drops, with the drop rules each one failed."""
    return _refreshed(spark, tables_dir, "rejected_transactions")


def rejected_transaction_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, rejected records and rejected share per topic partition and broker hour."""
    return Q.rejection_rates(layers(spark, tables_dir).parsed_transactions)


def expectation_metrics_by_arrival(spark: SparkSession, tables_dir: str, trigger_every: str = "15 minutes") -> DataFrame:
    """Rule counts of the records that arrived in each ``trigger_every`` of broker time,
    as ``expectation_metrics`` gives them for all records.
    """
    parsed = layers(spark, tables_dir).parsed_transactions
    update = F.window("kafka_timestamp", trigger_every)
    per_update = Q.expectation_metrics(parsed.withColumn("u", update), group_by=["u"])
    return per_update.select(
        F.col("u.start").alias("update_start"), F.col("u.end").alias("update_end"), "rule", "action", "passed", "failed"
    )


def kafka_subscribe(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """The captured records from the earliest offset, or those of one ``topic``.

    A live subscription uses :func:`cardwatch.sources.subscribe` with a JSON
    settings document (SASL_SSL, PLAIN login); the records have the same shape.
    """
    return replay_topic(TableFolder(spark, tables_dir).card_envelopes(), topic)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every layer once as a triggered streaming update from empty state.

    The raw tables are read as file streams; tables and checkpoints go to a
    fresh folder under the session's checkpoint folder. Returns the rows
    written per table.
    """
    return _pipeline(spark, tables_dir).run_once().rows_written_frame(spark)


# Alerts ----------------------------------------------------------------------

def high_value_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose amount exceeds their customer's per-transaction limit."""
    return _refreshed(spark, tables_dir, "high_value_alerts")


def fraud_card_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose card is on the fraud watchlist, for known customers."""
    return _refreshed(spark, tables_dir, "fraud_card_alerts")


def active_effective_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud alerts from active entries already effective at the transaction time."""
    L = layers(spark, tables_dir)
    return A.fraud_card_alerts(
        L.silver_transactions, L.silver_watchlist, L.cardholders, L.now, active_only=True, effective_only=True
    )


def time_bounded_fraud_alerts(spark: SparkSession, tables_dir: str, validity: str = DEFAULT_VALIDITY) -> DataFrame:
    """Fraud alerts whose transaction falls within ``validity`` after the entry takes effect.

    Written by the pipeline's own stream, whose join then keeps rows only for that time and
    the watermarks; over stored pipeline tables it is a batch join.
    """
    if spark.conf.get(PIPELINE_ROOT_CONF, None):
        L = layers(spark, tables_dir)
        return A.fraud_card_alerts(L.silver_transactions, L.silver_watchlist, L.cardholders, L.now, validity=validity)
    pipeline = _pipeline(spark, tables_dir, validity)
    pipeline.run_once("fraud_card_alerts")
    return spark.read.parquet(pipeline.lake.table_path("fraud_card_alerts"))


def watchlist_card_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All card matches before the customer join, flagging unknown customers."""
    L = layers(spark, tables_dir)
    return A.watchlist_card_matches(L.silver_transactions, L.watchlist_entries, L.cardholders)


def distinct_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fraud alert id with its number of rows."""
    return A.distinct_fraud_alerts(layers(spark, tables_dir).fraud_card_alerts)


def all_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both alert types in one shape."""
    L = layers(spark, tables_dir)
    return A.all_alerts(L.high_value_alerts, L.fraud_card_alerts)


def alert_dedup_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alert id across both types: what delivery sends from."""
    return A.alert_dedup_feed(all_alerts(spark, tables_dir))


def unmatched_watchlist_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist ids that matched no transaction."""
    L = layers(spark, tables_dir)
    return A.unmatched_watchlist_entries(L.silver_watchlist, L.silver_transactions)


def high_value_alerts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions over the limit that their customer had when they happened."""
    L = layers(spark, tables_dir)
    return AO.high_value_alerts_as_of(L.timed_transactions, L.cardholders)


# Card activity ---------------------------------------------------------------

def _silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_from_bronze(bronze_from_envelopes(TableFolder(spark, tables_dir).envelope_stream()))


def card_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per burst of uses of a card: three or more within ten minutes."""
    root = work_root(spark, "card-velocity")
    SC.raise_velocity_alerts(with_event_time(_silver_stream(spark, tables_dir)), root)
    return spark.read.parquet(f"{root}/alerts").drop("batch_id")


def card_country_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards used on site in two countries within an hour."""
    return CA.card_country_hops(layers(spark, tables_dir).timed_transactions)


def card_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's transactions in sessions of continuous use that a 5-minute watermark has closed."""
    return _refreshed(spark, tables_dir, "card_sessions")


def transactions_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction once an hour at most, however often its record was sent."""
    root = work_root(spark, "first-seen")
    columns = ["kafka_partition", "kafka_offset", "kafka_timestamp", *PAYLOAD_FIELDS]
    SC.pass_first_seen(_silver_stream(spark, tables_dir).select(columns), root)
    return spark.read.parquet(f"{root}/table").select(columns)


# Watchlist -------------------------------------------------------------------

def watchlist_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state per watchlist id; the latest-arriving file wins."""
    lines = TableFolder(spark, tables_dir).stream("watchlist_lines", WATCHLIST_LINE_SCHEMA)
    path = f"{work_root(spark, 'watchlist-current')}/table"
    U.upsert_stream(U.watchlist_current_updates(WL.watchlist_entries(lines)), path, f"{path}-checkpoint")
    return U.watchlist_current_table(spark, path)


def watchlist_entry_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlist file: entries dated before or after the file's arrival, and by how much."""
    return WL.watchlist_entry_timing(layers(spark, tables_dir).watchlist_entries)


def watchlist_rescued_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared or wrongly cased fields of the watchlist lines."""
    return WL.watchlist_rescued_fields(layers(spark, tables_dir).watchlist_lines)


def watchlist_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type per top-level field of the watchlist lines."""
    return WL.watchlist_schema_inference(layers(spark, tables_dir).watchlist_lines)


def timestamp_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose time text is present but unreadable."""
    L = layers(spark, tables_dir)
    return IC.timestamp_parse_failures(L.silver_transactions, L.watchlist_records)


# Windows ---------------------------------------------------------------------

def tumbling_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts of the windows a 5-minute watermark has closed."""
    return _refreshed(spark, tables_dir, "transaction_count_by_minute")


def sliding_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute sliding counts of the windows a 5-minute watermark has closed."""
    return _refreshed(spark, tables_dir, "transaction_count_by_minute_sliding_window")


def tumbling_count_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts over all history."""
    return W.tumbling_count_all(layers(spark, tables_dir).timed_transactions)


def sliding_count_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute sliding counts over all history."""
    return W.sliding_count_all(layers(spark, tables_dir).timed_transactions)


def transactions_per_minute(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The per-minute series of the hour before ``as_of``."""
    if spark.conf.get(PIPELINE_ROOT_CONF, None):
        return W.transactions_per_minute(tumbling_count(spark, tables_dir), as_of)
    return W.transactions_per_minute(W.tumbling_count(layers(spark, tables_dir).timed_transactions), as_of)


# Monitoring ------------------------------------------------------------------

def volume_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counters: transactions, total and mean amount, distinct customers."""
    return M.volume_counters(layers(spark, tables_dir).silver_transactions)


def volume_counters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counters with a sketch-based distinct-customer count (within a few percent)."""
    return M.volume_counters(layers(spark, tables_dir).silver_transactions, approx=True)


def active_alert_counters(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fraud and high-value alerts for transactions in the 24 hours up to ``as_of``."""
    L = layers(spark, tables_dir)
    return M.active_alert_counters(L.fraud_card_alerts, L.high_value_alerts, as_of)


def alert_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud alerts per watchlist risk level."""
    return M.alert_severity(layers(spark, tables_dir).fraud_card_alerts)


def alert_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and their share per alert type, across both alert outputs."""
    L = layers(spark, tables_dir)
    return M.alert_distribution(L.high_value_alerts, L.fraud_card_alerts)


def merchant_category_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and amount per merchant category."""
    return M.merchant_category_volume(layers(spark, tables_dir).silver_transactions)


def payment_channel_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, amount and share of transactions per payment channel."""
    return M.payment_channel_breakdown(layers(spark, tables_dir).silver_transactions)


def international_vs_domestic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and amount for international, domestic and unknown transactions."""
    return M.international_vs_domestic(layers(spark, tables_dir).silver_transactions)


def amount_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of amounts over fixed edges, with negative and missing buckets."""
    return M.amount_distribution(layers(spark, tables_dir).silver_transactions)


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten merchants with the largest amount (ties by merchant id)."""
    return M.top_merchants(layers(spark, tables_dir).silver_transactions)


def fraud_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud alerts, amount and distinct cards per transaction country and city."""
    return M.fraud_hotspots(layers(spark, tables_dir).fraud_card_alerts)


def top_watchlist_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten watchlist ids with the most fraud alerts (ties by id)."""
    return M.top_watchlist_matches(layers(spark, tables_dir).fraud_card_alerts)


def device_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud alerts and distinct cards per device, exposing devices shared across cards."""
    return M.device_alerts(layers(spark, tables_dir).fraud_card_alerts)


def device_alerts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud alerts per device with a sketch-based distinct-card count."""
    return M.device_alerts(layers(spark, tables_dir).fraud_card_alerts, approx=True)


def fraud_alerts_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud alerts and distinct alert ids per event-time hour."""
    return M.fraud_alerts_over_time(layers(spark, tables_dir).fraud_card_alerts)


def risk_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cardholders per 10-point risk band."""
    return M.risk_score_distribution(layers(spark, tables_dir).cardholders)


def high_risk_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cardholders scoring 80 or more, with their alert counts of each type."""
    L = layers(spark, tables_dir)
    return M.high_risk_customers(L.cardholders, L.fraud_card_alerts, L.high_value_alerts)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, mean risk, transactions and amount per customer segment."""
    L = layers(spark, tables_dir)
    return M.customer_segments(L.cardholders, L.silver_transactions)


def customer_transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: transactions, amount, first and last event time, alerts of each type."""
    L = layers(spark, tables_dir)
    return M.customer_transaction_summary(L.silver_transactions, L.high_value_alerts, L.fraud_card_alerts)


def merchant_alert_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: transactions, alerts of each type and the alert rate."""
    L = layers(spark, tables_dir)
    return M.merchant_alert_rates(L.silver_transactions, L.over_limit, L.fraud_card_alerts)


def merchant_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of the amounts per merchant, from stored hourly summaries."""
    path = f"{work_root(spark, 'amount-summaries')}/table"
    U.upsert_stream(AS.hourly_summaries(with_event_time(_silver_stream(spark, tables_dir))), path, f"{path}-checkpoint")
    return AS.merchant_amount_percentiles(U.current(spark, path, "period"))


def alert_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts, customers and amount by alert type, country and city, with all subtotals."""
    L = layers(spark, tables_dir)
    return M.alert_rollup(L.over_limit, L.fraud_card_alerts)


def unknown_customer_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose customer id is not in the cardholder snapshot, per id."""
    L = layers(spark, tables_dir)
    return M.unknown_customer_transactions(L.silver_transactions, L.cardholders)


def common_purchase_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where cards were used before they were listed as compromised."""
    L = layers(spark, tables_dir)
    return M.common_purchase_points(L.timed_transactions, L.silver_watchlist)


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension: each customer's newest version, merged from the snapshot by customer id."""
    updates = CH.current_cardholders(TableFolder(spark, tables_dir).stream("cardholders", CARDHOLDER_SCHEMA))
    path = f"{work_root(spark, 'silver-customers')}/table"
    U.upsert_stream(updates, path, f"{path}-checkpoint")
    return U.current(spark, path, "customer_id")


def transactions_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record of each transaction, merged from the stream of silver transactions."""
    silver = silver_from_bronze(bronze_from_envelopes(TableFolder(spark, tables_dir).envelope_stream()))
    path = f"{work_root(spark, 'transactions-current')}/table"
    U.upsert_stream(IC.transactions_current(silver), path, f"{path}-checkpoint")
    return U.current(spark, path, "transaction_id")


def duplicate_cardholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids with several snapshot rows, their versions and limit conflicts."""
    return CH.duplicate_cardholders(layers(spark, tables_dir).cardholders)


# Ingestion checks ------------------------------------------------------------

def kafka_partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and gaps, time range, keyless records."""
    return IC.kafka_partition_progress(layers(spark, tables_dir).envelopes)


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions more than five minutes behind the newest event time already seen."""
    L = layers(spark, tables_dir)
    return IC.late_transactions(L.silver_transactions, times=L.broker_times)


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids reaching silver more than once, and how the copies differ."""
    return IC.duplicate_transaction_ids(layers(spark, tables_dir).silver_transactions)


# Notifications ---------------------------------------------------------------

def fraud_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rendered e-mail per fraud alert id."""
    return N.fraud_notifications(layers(spark, tables_dir).fraud_card_alerts)


def high_value_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rendered e-mail per high-value alert id."""
    return N.high_value_notifications(layers(spark, tables_dir).high_value_alerts)


def all_messages(L: Layers) -> DataFrame:
    """Rendered messages of both alert types, with their type."""
    fraud, high_value = N.fraud_notifications(L.fraud_card_alerts), N.high_value_notifications(L.high_value_alerts)
    return fraud.withColumn("alert_type", F.lit(FRAUD_ALERT_TYPE)).unionByName(high_value.withColumn("alert_type", F.lit(HIGH_VALUE_ALERT_TYPE)))


def notification_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send pending messages through the stand-in transport that refuses suppressed
    and missing recipients; one logged attempt per alert not yet delivered."""
    L = layers(spark, tables_dir)
    path = f"{work_root(spark, 'delivery')}/attempts"
    batch_id = (L.delivery_log.agg(F.max("batch_id")).first()[0] or 0) + 1
    SD.deliver_messages(all_messages(L), L.delivery_log, path, batch_id, D.SuppressionListTransport, L.suppressed_recipients)
    return SD.read_log(spark, path).select("alert_id", "recipient", "sent", "error")


def alert_delivery_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every layer once and e-mail the alerts of both types; per type, what was sent, retried and refused.

    The transport is the stand-in that refuses suppressed and missing recipients.
    """
    tables = TableFolder(spark, tables_dir)
    return SD.refresh_and_deliver(_pipeline(spark, tables_dir), tables.delivery_log, D.SuppressionListTransport, tables.suppressed_recipients)


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch: alerts attempted, attempts, sent and failed."""
    return D.delivery_summary(layers(spark, tables_dir).delivery_log)


def pending_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert ids still awaiting a successful delivery, with failed attempts so far."""
    L = layers(spark, tables_dir)
    return D.pending_notifications(L.alert_feed(), L.delivery_log)


def alert_delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delivery status row per alert id from the attempt log."""
    path = work_root(spark, "delivery-status")
    U.merge_delivery_status(TableFolder(spark, tables_dir).stream("delivery_log", DELIVERY_LOG_SCHEMA), path, f"{path}-checkpoint")
    return U.delivery_status_table(spark, path)


def notification_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between a transaction and its delivered alert, per alert type."""
    return D.notification_latency(all_alerts(spark, tables_dir), layers(spark, tables_dir).delivery_log)

