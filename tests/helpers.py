"""Small builders of hand-made input rows for the tests."""

import datetime as dt

from cardwatch.schemas import CARDHOLDER_SCHEMA, PAYLOAD_FIELDS, SILVER_TRANSACTION_COLUMNS

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def silver_rows(spark, rows):
    """Silver transactions from dicts of payload fields; lineage columns are filled in."""
    out = []
    for i, r in enumerate(rows):
        payload = [r.get(f) for f in PAYLOAD_FIELDS]
        out.append(tuple(payload) + ("card.authorizations", 0, i, T0, T0, T0))
    schema = (
        "transaction_id string, customer_id string, card_number string, merchant_id string, merchant_name string, "
        "merchant_category string, amount double, currency string, transaction_type string, "
        "payment_channel string, device_id string, city string, country string, transaction_timestamp string, "
        "is_international boolean, status string, kafka_topic string, kafka_partition int, kafka_offset bigint, "
        "kafka_timestamp timestamp, bronze_ingestion_timestamp timestamp, silver_ingestion_timestamp timestamp"
    )
    return spark.createDataFrame(out, schema).select(*SILVER_TRANSACTION_COLUMNS)


def cardholder_rows(spark, rows):
    cols = [f.name for f in CARDHOLDER_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], CARDHOLDER_SCHEMA)


def watchlist_rows(spark, rows):
    """Silver watchlist rows from dicts (already upper-cased where silver upper-cases)."""
    schema = (
        "watchlist_id string, watch_type string, status string, risk_level string, action string, "
        "reason_code string, reason_description string, reported_by string, country string, city string, "
        "effective_from timestamp, source_file string, silver_ingestion_timestamp timestamp"
    )
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)
