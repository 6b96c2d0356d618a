"""Each job against the DuckDB SQL stating its result, run over the same tables."""

import pytest

from cardwatch.plans import jobs
from cardwatch.plans import duckdb_sql as sql
from oracle import compare

FEED_COLUMNS = ["alert_id", "alert_type", "alert_rows", "customer_email"]

PAIRS = {
    "alert_rollup": (jobs.alert_rollup, sql.ALERT_ROLLUP),
    "high_value_alerts_as_of": (jobs.high_value_alerts_as_of, sql.HIGH_VALUE_ALERTS_AS_OF),
    "card_country_hops": (jobs.card_country_hops, sql.CARD_COUNTRY_HOPS),
    "card_velocity_alerts": (jobs.card_velocity_alerts, sql.CARD_VELOCITY_ALERTS),
    "card_sessions": (jobs.card_sessions, sql.CARD_SESSIONS),
    "alert_dedup_feed": (lambda spark, path: jobs.alert_dedup_feed(spark, path).select(*FEED_COLUMNS), sql.ALERT_DEDUP_FEED),
    "alert_delivery_refresh": (jobs.alert_delivery_refresh, sql.ALERT_DELIVERY_REFRESH),
    "notification_latency": (jobs.notification_latency, sql.NOTIFICATION_LATENCY),
    "watchlist_entry_timing": (jobs.watchlist_entry_timing, sql.WATCHLIST_ENTRY_TIMING),
    "silver_customers": (jobs.silver_customers, sql.SILVER_CUSTOMERS),
    "transactions_current": (jobs.transactions_current, sql.TRANSACTIONS_CURRENT),
    "common_purchase_points": (jobs.common_purchase_points, sql.COMMON_PURCHASE_POINTS),
    "rejected_transaction_rates": (jobs.rejected_transaction_rates, sql.REJECTED_TRANSACTION_RATES),
    "notification_delivery": (jobs.notification_delivery, sql.NOTIFICATION_DELIVERY),
    "bronze_watchlist": (jobs.bronze_watchlist, sql.BRONZE_WATCHLIST),
    "watchlist_rescued_fields": (jobs.watchlist_rescued_fields, sql.WATCHLIST_RESCUED_FIELDS),
    "kafka_subscribe": (jobs.kafka_subscribe, sql.KAFKA_SUBSCRIBE),
    "incremental_refresh": (jobs.incremental_refresh, sql.INCREMENTAL_REFRESH),
    "expectation_metrics_by_arrival": (jobs.expectation_metrics_by_arrival, sql.EXPECTATION_METRICS_BY_ARRIVAL),
    "bronze_transactions": (jobs.bronze_transactions, sql.BRONZE_TRANSACTIONS),
    "silver_transactions": (jobs.silver_transactions, sql.SILVER_TRANSACTIONS),
    "silver_watchlist": (jobs.silver_watchlist, sql.SILVER_WATCHLIST),
    "expectation_metrics": (jobs.expectation_metrics, sql.EXPECTATION_METRICS),
    "rejected_transactions": (jobs.rejected_transactions, sql.REJECTED_TRANSACTIONS),
    "high_value_alerts": (jobs.high_value_alerts, sql.HIGH_VALUE_ALERTS),
    "fraud_card_alerts": (jobs.fraud_card_alerts, sql.FRAUD_CARD_ALERTS),
    "active_effective_fraud_alerts": (jobs.active_effective_fraud_alerts, sql.ACTIVE_EFFECTIVE_FRAUD_ALERTS),
    "time_bounded_fraud_alerts": (jobs.time_bounded_fraud_alerts, sql.TIME_BOUNDED_FRAUD_ALERTS),
    "watchlist_card_matches": (jobs.watchlist_card_matches, sql.WATCHLIST_CARD_MATCHES),
    "distinct_fraud_alerts": (jobs.distinct_fraud_alerts, sql.DISTINCT_FRAUD_ALERTS),
    "all_alerts": (jobs.all_alerts, sql.ALL_ALERTS),
    "unmatched_watchlist_entries": (jobs.unmatched_watchlist_entries, sql.UNMATCHED_WATCHLIST_ENTRIES),
    "watchlist_current": (jobs.watchlist_current, sql.WATCHLIST_CURRENT),
    "timestamp_parse_failures": (jobs.timestamp_parse_failures, sql.TIMESTAMP_PARSE_FAILURES),
    "tumbling_count": (jobs.tumbling_count, sql.TUMBLING_COUNT),
    "sliding_count": (jobs.sliding_count, sql.SLIDING_COUNT),
    "tumbling_count_all": (jobs.tumbling_count_all, sql.TUMBLING_COUNT_ALL),
    "sliding_count_all": (jobs.sliding_count_all, sql.SLIDING_COUNT_ALL),
    "transactions_per_minute": (jobs.transactions_per_minute, sql.TRANSACTIONS_PER_MINUTE),
    "volume_counters": (jobs.volume_counters, sql.VOLUME_COUNTERS),
    "active_alert_counters": (jobs.active_alert_counters, sql.ACTIVE_ALERT_COUNTERS),
    "alert_severity": (jobs.alert_severity, sql.ALERT_SEVERITY),
    "alert_distribution": (jobs.alert_distribution, sql.ALERT_DISTRIBUTION),
    "merchant_category_volume": (jobs.merchant_category_volume, sql.MERCHANT_CATEGORY_VOLUME),
    "payment_channel_breakdown": (jobs.payment_channel_breakdown, sql.PAYMENT_CHANNEL_BREAKDOWN),
    "international_vs_domestic": (jobs.international_vs_domestic, sql.INTERNATIONAL_VS_DOMESTIC),
    "amount_distribution": (jobs.amount_distribution, sql.AMOUNT_DISTRIBUTION),
    "top_merchants": (jobs.top_merchants, sql.TOP_MERCHANTS),
    "fraud_hotspots": (jobs.fraud_hotspots, sql.FRAUD_HOTSPOTS),
    "top_watchlist_matches": (jobs.top_watchlist_matches, sql.TOP_WATCHLIST_MATCHES),
    "device_alerts": (jobs.device_alerts, sql.DEVICE_ALERTS),
    "fraud_alerts_over_time": (jobs.fraud_alerts_over_time, sql.FRAUD_ALERTS_OVER_TIME),
    "risk_score_distribution": (jobs.risk_score_distribution, sql.RISK_SCORE_DISTRIBUTION),
    "high_risk_customers": (jobs.high_risk_customers, sql.HIGH_RISK_CUSTOMERS),
    "customer_segments": (jobs.customer_segments, sql.CUSTOMER_SEGMENTS),
    "customer_transaction_summary": (jobs.customer_transaction_summary, sql.CUSTOMER_TRANSACTION_SUMMARY),
    "merchant_alert_rates": (jobs.merchant_alert_rates, sql.MERCHANT_ALERT_RATES),
    "unknown_customer_transactions": (jobs.unknown_customer_transactions, sql.UNKNOWN_CUSTOMER_TRANSACTIONS),
    "duplicate_cardholders": (jobs.duplicate_cardholders, sql.DUPLICATE_CARDHOLDERS),
    "kafka_partition_progress": (jobs.kafka_partition_progress, sql.KAFKA_PARTITION_PROGRESS),
    "late_transactions": (jobs.late_transactions, sql.LATE_TRANSACTIONS),
    "duplicate_transaction_ids": (jobs.duplicate_transaction_ids, sql.DUPLICATE_TRANSACTION_IDS),
    "delivery_summary": (jobs.delivery_summary, sql.DELIVERY_SUMMARY),
    "pending_notifications": (jobs.pending_notifications, sql.PENDING_NOTIFICATIONS),
    "alert_delivery_status": (jobs.alert_delivery_status, sql.ALERT_DELIVERY_STATUS),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb_sql_on_odd_tables(spark, odd_tables, name):
    job, query = PAIRS[name]
    ok, message = compare(job(spark, odd_tables), odd_tables, query)
    assert ok, message


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb_sql_on_smallest_scale(spark, small_tables, name):
    job, query = PAIRS[name]
    ok, message = compare(job(spark, small_tables), small_tables, query)
    assert ok, message
