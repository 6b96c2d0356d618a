"""Schemas of the inputs and the fixed column orders of the outputs."""

from pyspark.sql import types as T

# Fields of the transaction payload carried in the Kafka record value, in order.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("card_number", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("payment_channel", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("transaction_timestamp", T.StringType()),
        T.StructField("is_international", T.BooleanType()),
        T.StructField("status", T.StringType()),
    ]
)
PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]

# Kafka record as delivered by Spark's Kafka source.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Business fields of one watchlist record, all read as text.
WATCHLIST_FIELDS = [
    "watchlist_id",
    "watch_type",
    "status",
    "risk_level",
    "action",
    "reason_code",
    "reason_description",
    "reported_by",
    "country",
    "city",
    "effective_from",
]
WATCHLIST_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in WATCHLIST_FIELDS])

# One line of a watchlist landing file, with where it came from.
WATCHLIST_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

CARDHOLDER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("transaction_limit", T.DoubleType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

DELIVERY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("alert_id", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("sent", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

BRONZE_TRANSACTION_COLUMNS = [
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
    "ingestion_timestamp",
]

SILVER_TRANSACTION_COLUMNS = PAYLOAD_FIELDS + [
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
    "bronze_ingestion_timestamp",
    "silver_ingestion_timestamp",
]

BRONZE_WATCHLIST_COLUMNS = WATCHLIST_FIELDS + ["_rescued_data", "source_file", "ingestion_timestamp"]

SILVER_WATCHLIST_COLUMNS = WATCHLIST_FIELDS + ["source_file", "silver_ingestion_timestamp"]

HIGH_VALUE_ALERT_COLUMNS = [
    "alert_id",
    "alert_type",
    "alert_timestamp",
    "transaction_id",
    "customer_id",
    "customer_email",
    "customer_name",
    "transaction_amount",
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
]

FRAUD_ALERT_COLUMNS = [
    "alert_id",
    "alert_type",
    "alert_timestamp",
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
    "transaction_city",
    "transaction_country",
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
]

WINDOW_COUNT_COLUMNS = ["window_start", "window_end", "transaction_count"]

HIGH_VALUE_ALERT_TYPE = "HIGH_VALUE_TRANSACTION"
FRAUD_ALERT_TYPE = "FRAUD_WATCHLIST_MATCH"
