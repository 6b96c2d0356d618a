"""SQL (DuckDB dialect) stating what the jobs of :mod:`cardwatch.plans.jobs` return.

Each constant is a complete query over the raw tables registered as views
under their names (``card_envelopes``, ``cardholders``, ``watchlist_lines``,
``delivery_log``, ``suppressed_recipients``). They are written independently
of the Spark code and serve as its test oracle. Timestamps come out as UTC
wall-clock values; processing-time columns use ``now()``.
"""

# The layers shared by the queries below, as common table expressions.
_LAYERS = r"""
WITH bronze AS (
    SELECT try(decode("key")) AS "key", try(decode("value")) AS "value", topic, "partition", "offset",
           timezone('UTC', "timestamp") AS "timestamp", "timestampType"
    FROM card_envelopes
),
prepared AS (
    -- a bare NaN amount is a NaN; mark it so the strict JSON reader accepts the payload
    SELECT *, regexp_replace("value", '("amount"\s*:\s*)NaN', '\1"<<bare NaN>>"') AS j FROM bronze
),
objects AS (
    SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS obj FROM prepared
),
parsed AS (
    SELECT
        obj->>'$.transaction_id' AS transaction_id,
        obj->>'$.customer_id' AS customer_id,
        obj->>'$.card_number' AS card_number,
        obj->>'$.merchant_id' AS merchant_id,
        obj->>'$.merchant_name' AS merchant_name,
        obj->>'$.merchant_category' AS merchant_category,
        CASE WHEN json_type(obj, '$.amount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                 THEN CAST(obj->>'$.amount' AS DOUBLE)
             WHEN obj->>'$.amount' = '<<bare NaN>>' THEN CAST('NaN' AS DOUBLE) END AS amount,
        obj->>'$.currency' AS currency,
        obj->>'$.transaction_type' AS transaction_type,
        obj->>'$.payment_channel' AS payment_channel,
        obj->>'$.device_id' AS device_id,
        obj->>'$.city' AS city,
        obj->>'$.country' AS country,
        obj->>'$.transaction_timestamp' AS transaction_timestamp,
        CASE WHEN json_type(obj, '$.is_international') = 'BOOLEAN'
                 THEN CAST(obj->>'$.is_international' AS BOOLEAN) END AS is_international,
        obj->>'$.status' AS status,
        "value",
        topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
        "timestamp" AS kafka_timestamp
    FROM objects
),
silver AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_timestamp,
                 '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN timezone('UTC', try_cast(
                 CASE WHEN regexp_matches(transaction_timestamp, '(Z|[+-]\d{2}:\d{2})$')
                      THEN transaction_timestamp ELSE transaction_timestamp || 'Z' END AS TIMESTAMPTZ)) END
            AS event_time
    FROM parsed
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
      AND card_number IS NOT NULL AND merchant_id IS NOT NULL
),
wl_lines AS (
    SELECT source_file, line_number, timezone('UTC', arrived_at) AS arrived_at, line,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
    FROM watchlist_lines
    WHERE NOT (line IS NULL OR trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '')
),
wl_records AS (
    SELECT source_file, line_number, arrived_at,
        obj->>'$.watchlist_id' AS watchlist_id, obj->>'$.watch_type' AS watch_type, obj->>'$.status' AS status,
        obj->>'$.risk_level' AS risk_level, obj->>'$.action' AS action, obj->>'$.reason_code' AS reason_code,
        obj->>'$.reason_description' AS reason_description, obj->>'$.reported_by' AS reported_by,
        obj->>'$.country' AS country, obj->>'$.city' AS city, obj->>'$.effective_from' AS effective_from
    FROM wl_lines
),
wl AS (
    SELECT source_file, line_number, arrived_at,
        upper(watchlist_id) AS watchlist_id, watch_type, upper(status) AS status, upper(risk_level) AS risk_level,
        upper(action) AS action, reason_code, reason_description, reported_by, country, city,
        CASE WHEN regexp_full_match(effective_from, '\d{2}-[A-Za-z]{3}-\d{4} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(effective_from, '%d-%b-%Y %H:%M:%S') END AS effective_from
    FROM wl_records
),
ch AS (
    SELECT *, concat_ws(' ', first_name, last_name) AS customer_name FROM cardholders
),
current_ch AS (
    SELECT * FROM cardholders
    QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY updated_at DESC, risk_score DESC NULLS LAST, transaction_limit DESC NULLS LAST) = 1
),
hv AS (
    SELECT 'ALERT-' || s.transaction_id AS alert_id, 'HIGH_VALUE_TRANSACTION' AS alert_type,
        now() AS alert_timestamp, s.transaction_id, s.customer_id, c.email AS customer_email, c.customer_name,
        s.amount AS transaction_amount, c.transaction_limit, s.currency, s.merchant_name, s.merchant_category,
        s.transaction_type, s.payment_channel, s.city, s.country, s.is_international, s.transaction_timestamp,
        s.status, s.merchant_id, s.event_time
    FROM silver s JOIN ch c ON s.customer_id = c.customer_id
    WHERE s.amount > c.transaction_limit OR (isnan(s.amount) AND c.transaction_limit IS NOT NULL)
),
fraud AS (
    SELECT 'FRAUD-' || s.transaction_id || '-' || w.watchlist_id AS alert_id,
        'FRAUD_WATCHLIST_MATCH' AS alert_type, now() AS alert_timestamp, s.transaction_id, s.customer_id,
        c.email AS customer_email, c.customer_name, s.card_number, s.amount, s.currency, s.merchant_id,
        s.merchant_name, s.merchant_category, s.transaction_type, s.payment_channel, s.device_id,
        s.city AS transaction_city, s.country AS transaction_country, s.event_time AS transaction_timestamp,
        w.watchlist_id, w.watch_type, w.risk_level, w.action, w.reason_code, w.reason_description,
        w.effective_from AS watchlist_effective_from, w.reported_by, w.city AS watchlist_city,
        w.country AS watchlist_country, w.status AS watchlist_status
    FROM silver s JOIN wl w ON s.card_number = w.watchlist_id JOIN ch c ON s.customer_id = c.customer_id
),
log AS (
    SELECT DISTINCT ON (attempt_id) attempt_id, batch_id, alert_id, alert_type, recipient,
        timezone('UTC', attempted_at) AS attempted_at, sent, error
    FROM delivery_log
)
"""

_FRAUD_COLUMNS = """alert_id, alert_type, alert_timestamp, transaction_id, customer_id, customer_email, customer_name,
    card_number, amount, currency, merchant_id, merchant_name, merchant_category, transaction_type, payment_channel,
    device_id, transaction_city, transaction_country, transaction_timestamp, watchlist_id, watch_type, risk_level,
    action, reason_code, reason_description, watchlist_effective_from, reported_by, watchlist_city, watchlist_country"""

_HIGH_VALUE_COLUMNS = """alert_id, alert_type, alert_timestamp, transaction_id, customer_id, customer_email,
    customer_name, transaction_amount, transaction_limit, currency, merchant_name, merchant_category,
    transaction_type, payment_channel, city, country, is_international, transaction_timestamp, status"""

_AMOUNT = "CASE WHEN NOT isnan(amount) THEN amount END"

BRONZE_TRANSACTIONS = _LAYERS + """
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType", now() AS ingestion_timestamp
FROM bronze"""

SILVER_TRANSACTIONS = _LAYERS + """
SELECT transaction_id, customer_id, card_number, merchant_id, merchant_name, merchant_category, amount, currency,
    transaction_type, payment_channel, device_id, city, country, transaction_timestamp, is_international, status,
    kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, now() AS bronze_ingestion_timestamp,
    now() AS silver_ingestion_timestamp
FROM silver"""

SILVER_WATCHLIST = _LAYERS + """
SELECT watchlist_id, watch_type, status, risk_level, action, reason_code, reason_description, reported_by, country,
    city, effective_from, source_file, now() AS silver_ingestion_timestamp
FROM wl"""

EXPECTATION_METRICS = _LAYERS + """
SELECT rule, action, CAST(passed AS BIGINT) AS passed, CAST(n - passed AS BIGINT) AS failed
FROM (
    SELECT count(*) AS n,
        count_if(transaction_id IS NOT NULL) AS p1, count_if(customer_id IS NOT NULL) AS p2,
        count_if(card_number IS NOT NULL) AS p3, count_if(merchant_id IS NOT NULL) AS p4,
        count_if(coalesce(amount > 0 OR isnan(amount), false)) AS p5
    FROM parsed
) t,
LATERAL (VALUES ('valid_transaction_id', 'drop', p1), ('valid_customer_id', 'drop', p2),
    ('valid_card_number', 'drop', p3), ('valid_merchant_id', 'drop', p4), ('valid_amount', 'warn', p5))
    AS r(rule, action, passed)"""

REJECTED_TRANSACTIONS = _LAYERS + """
SELECT kafka_partition, kafka_offset, failed_rules, "value" FROM (
    SELECT kafka_partition, kafka_offset, "value",
        list_filter([CASE WHEN card_number IS NULL THEN 'valid_card_number' END,
                     CASE WHEN customer_id IS NULL THEN 'valid_customer_id' END,
                     CASE WHEN merchant_id IS NULL THEN 'valid_merchant_id' END,
                     CASE WHEN transaction_id IS NULL THEN 'valid_transaction_id' END], lambda x: x IS NOT NULL)
            AS failed_rules
    FROM parsed
) WHERE len(failed_rules) > 0"""

HIGH_VALUE_ALERTS = _LAYERS + f"SELECT {_HIGH_VALUE_COLUMNS} FROM hv"

FRAUD_CARD_ALERTS = _LAYERS + f"SELECT {_FRAUD_COLUMNS} FROM fraud"

ACTIVE_EFFECTIVE_FRAUD_ALERTS = _LAYERS + f"""
SELECT {_FRAUD_COLUMNS} FROM fraud
WHERE watchlist_status = 'ACTIVE' AND watchlist_effective_from <= transaction_timestamp"""

TIME_BOUNDED_FRAUD_ALERTS = _LAYERS + f"""
SELECT {_FRAUD_COLUMNS} FROM fraud
WHERE watchlist_effective_from <= transaction_timestamp
  AND transaction_timestamp <= watchlist_effective_from + INTERVAL 7 DAYS"""

WATCHLIST_CARD_MATCHES = _LAYERS + """
SELECT s.kafka_partition, s.kafka_offset, w.source_file, w.line_number, s.transaction_id, s.card_number,
    s.customer_id, w.watchlist_id, w.status,
    EXISTS (SELECT 1 FROM cardholders c WHERE c.customer_id = s.customer_id) AS customer_known
FROM silver s JOIN wl w ON s.card_number = w.watchlist_id"""

DISTINCT_FRAUD_ALERTS = _LAYERS + """
SELECT alert_id, count(*) AS alert_rows, max(transaction_id) AS transaction_id, max(watchlist_id) AS watchlist_id,
    max(customer_id) AS customer_id
FROM fraud GROUP BY alert_id"""

ALL_ALERTS = _LAYERS + """
SELECT alert_id, alert_type, transaction_id, customer_id, customer_email, transaction_amount AS amount, currency,
    merchant_name, event_time FROM hv
UNION ALL
SELECT alert_id, alert_type, transaction_id, customer_id, customer_email, amount, currency, merchant_name,
    transaction_timestamp FROM fraud"""

UNMATCHED_WATCHLIST_ENTRIES = _LAYERS + """
SELECT watchlist_id, count(*) AS entries, count(DISTINCT source_file) AS files,
    list_sort(list_distinct(list(watch_type) FILTER (WHERE watch_type IS NOT NULL))) AS watch_types
FROM wl
WHERE watchlist_id IS NOT NULL AND watchlist_id NOT IN (SELECT card_number FROM silver)
GROUP BY watchlist_id"""

WATCHLIST_CURRENT = _LAYERS + """
SELECT watchlist_id, watch_type, status, risk_level, action, effective_from, source_file, entries FROM (
    SELECT *, count(*) OVER (PARTITION BY watchlist_id) AS entries,
        row_number() OVER (PARTITION BY watchlist_id
            ORDER BY arrived_at DESC, source_file DESC, line_number DESC) AS rn
    FROM wl WHERE watchlist_id IS NOT NULL
) WHERE rn = 1"""

TIMESTAMP_PARSE_FAILURES = _LAYERS + """
SELECT 'transaction' AS source, kafka_partition || ':' || kafka_offset AS record, transaction_timestamp AS raw_text
FROM silver WHERE transaction_timestamp IS NOT NULL AND event_time IS NULL
UNION ALL
SELECT 'watchlist', r.source_file || ':' || r.line_number, r.effective_from
FROM wl_records r JOIN wl w USING (source_file, line_number)
WHERE r.effective_from IS NOT NULL AND w.effective_from IS NULL"""

_MINUTES = """
minutes AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, count(*) AS n
    FROM silver WHERE event_time IS NOT NULL GROUP BY 1
),
slides AS (
    SELECT window_start - to_minutes(k) AS window_start, sum(n) AS n
    FROM minutes, range(5) AS r(k) GROUP BY 1
),
cut AS (
    SELECT make_timestamp(CAST(floor(epoch_us(max(event_time)) / 1000) * 1000 AS BIGINT)) - INTERVAL 5 MINUTE AS w
    FROM silver
)"""

TUMBLING_COUNT_ALL = _LAYERS + "," + _MINUTES + """
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, CAST(n AS BIGINT) AS transaction_count
FROM minutes"""

SLIDING_COUNT_ALL = _LAYERS + "," + _MINUTES + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, CAST(n AS BIGINT) AS transaction_count
FROM slides"""

TUMBLING_COUNT = _LAYERS + "," + _MINUTES + """
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, CAST(n AS BIGINT) AS transaction_count
FROM minutes, cut WHERE window_start + INTERVAL 1 MINUTE <= cut.w"""

SLIDING_COUNT = _LAYERS + "," + _MINUTES + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, CAST(n AS BIGINT) AS transaction_count
FROM slides, cut WHERE window_start + INTERVAL 5 MINUTE <= cut.w"""

TRANSACTIONS_PER_MINUTE = _LAYERS + "," + _MINUTES + """
SELECT window_start, CAST(n AS BIGINT) AS transaction_count
FROM minutes, cut
WHERE window_start + INTERVAL 1 MINUTE <= cut.w
  AND window_start >= TIMESTAMP '2026-03-19 23:00:00' AND window_start < TIMESTAMP '2026-03-20 00:00:00'"""

VOLUME_COUNTERS = _LAYERS + f"""
SELECT count(*) AS transactions, sum({_AMOUNT}) AS total_amount, avg({_AMOUNT}) AS avg_amount,
    count(DISTINCT customer_id) AS distinct_customers
FROM silver"""

ACTIVE_ALERT_COUNTERS = _LAYERS + """
SELECT
    (SELECT count(*) FROM fraud WHERE transaction_timestamp > TIMESTAMP '2026-03-19 00:00:00'
        AND transaction_timestamp <= TIMESTAMP '2026-03-20 00:00:00') AS fraud_alerts,
    (SELECT count(*) FROM hv WHERE event_time > TIMESTAMP '2026-03-19 00:00:00'
        AND event_time <= TIMESTAMP '2026-03-20 00:00:00') AS high_value_alerts"""

ALERT_SEVERITY = _LAYERS + "SELECT risk_level, count(*) AS alerts FROM fraud GROUP BY risk_level"

ALERT_DISTRIBUTION = _LAYERS + """
SELECT alert_type, count(*) AS alerts, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT alert_type FROM hv UNION ALL SELECT alert_type FROM fraud) GROUP BY alert_type"""

MERCHANT_CATEGORY_VOLUME = _LAYERS + f"""
SELECT merchant_category, count(*) AS transactions, sum({_AMOUNT}) AS total_amount
FROM silver GROUP BY merchant_category"""

PAYMENT_CHANNEL_BREAKDOWN = _LAYERS + f"""
SELECT payment_channel, count(*) AS transactions, sum({_AMOUNT}) AS total_amount,
    count(*) / sum(count(*)) OVER () AS share
FROM silver GROUP BY payment_channel"""

INTERNATIONAL_VS_DOMESTIC = _LAYERS + f"""
SELECT CASE WHEN is_international THEN 'international' WHEN NOT is_international THEN 'domestic'
    ELSE 'unknown' END AS label, count(*) AS transactions, sum({_AMOUNT}) AS total_amount
FROM silver GROUP BY 1"""

AMOUNT_DISTRIBUTION = _LAYERS + f"""
SELECT bucket, count(*) AS transactions, sum({_AMOUNT}) AS total_amount FROM (
    SELECT amount, CASE WHEN amount IS NULL OR isnan(amount) THEN 'null' WHEN amount < 0 THEN 'negative'
        WHEN amount < 25 THEN '0-25' WHEN amount < 50 THEN '25-50' WHEN amount < 100 THEN '50-100'
        WHEN amount < 250 THEN '100-250' ELSE '250+' END AS bucket
    FROM silver
) GROUP BY bucket"""

TOP_MERCHANTS = _LAYERS + f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, merchant_id) AS INTEGER) AS rank, merchant_id,
    merchant_name, transactions, total_amount
FROM (
    SELECT merchant_id, min(merchant_name) AS merchant_name, count(*) AS transactions,
        coalesce(sum({_AMOUNT}), 0) AS total_amount
    FROM silver GROUP BY merchant_id
) ORDER BY total_amount DESC, merchant_id LIMIT 10"""

FRAUD_HOTSPOTS = _LAYERS + f"""
SELECT transaction_country, transaction_city, count(*) AS alerts, sum({_AMOUNT}) AS total_amount,
    count(DISTINCT card_number) AS distinct_cards
FROM fraud GROUP BY transaction_country, transaction_city"""

TOP_WATCHLIST_MATCHES = _LAYERS + """
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, watchlist_id) AS INTEGER) AS rank, watchlist_id, alerts,
    distinct_transactions
FROM (
    SELECT watchlist_id, count(*) AS alerts, count(DISTINCT transaction_id) AS distinct_transactions
    FROM fraud GROUP BY watchlist_id
) ORDER BY alerts DESC, watchlist_id LIMIT 10"""

DEVICE_ALERTS = _LAYERS + """
SELECT device_id, count(*) AS alerts, count(DISTINCT card_number) AS distinct_cards FROM fraud GROUP BY device_id"""

FRAUD_ALERTS_OVER_TIME = _LAYERS + """
SELECT date_trunc('hour', transaction_timestamp) AS hour, count(*) AS alerts,
    count(DISTINCT alert_id) AS distinct_alert_ids
FROM fraud GROUP BY 1"""

RISK_SCORE_DISTRIBUTION = _LAYERS + """
SELECT CAST(floor(risk_score / 10) * 10 AS INTEGER) AS band, count(*) AS customers FROM current_ch GROUP BY 1"""

HIGH_RISK_CUSTOMERS = _LAYERS + """
SELECT c.customer_id, concat_ws(' ', c.first_name, c.last_name) AS customer_name, c.risk_score,
    (SELECT count(*) FROM fraud f WHERE f.customer_id = c.customer_id) AS fraud_alerts,
    (SELECT count(*) FROM hv h WHERE h.customer_id = c.customer_id) AS high_value_alerts
FROM current_ch c WHERE c.risk_score >= 80"""

CUSTOMER_SEGMENTS = _LAYERS + f"""
SELECT c.customer_segment, count(*) AS customers, avg(c.risk_score) AS avg_risk_score,
    CAST(coalesce(sum(t.n), 0) AS BIGINT) AS transactions, coalesce(sum(t.total), 0) AS total_amount
FROM current_ch c LEFT JOIN (
    SELECT customer_id, count(*) AS n, sum({_AMOUNT}) AS total FROM silver GROUP BY customer_id
) t ON t.customer_id = c.customer_id
GROUP BY c.customer_segment"""

CUSTOMER_TRANSACTION_SUMMARY = _LAYERS + f"""
SELECT s.customer_id, count(*) AS transactions, coalesce(sum({_AMOUNT}), 0) AS total_amount,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    coalesce(any_value(h.n), 0) AS high_value_alerts, coalesce(any_value(f.n), 0) AS fraud_alerts
FROM silver s
LEFT JOIN (SELECT customer_id, count(*) AS n FROM hv GROUP BY 1) h ON h.customer_id = s.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS n FROM fraud GROUP BY 1) f ON f.customer_id = s.customer_id
GROUP BY s.customer_id"""

MERCHANT_ALERT_RATES = _LAYERS + """
SELECT t.merchant_id, t.n AS transactions, coalesce(h.n, 0) AS high_value_alerts, coalesce(f.n, 0) AS fraud_alerts,
    (coalesce(h.n, 0) + coalesce(f.n, 0)) / t.n AS alert_rate
FROM (SELECT merchant_id, count(*) AS n FROM silver GROUP BY 1) t
LEFT JOIN (SELECT merchant_id, count(*) AS n FROM hv GROUP BY 1) h ON h.merchant_id = t.merchant_id
LEFT JOIN (SELECT merchant_id, count(*) AS n FROM fraud GROUP BY 1) f ON f.merchant_id = t.merchant_id"""

UNKNOWN_CUSTOMER_TRANSACTIONS = _LAYERS + f"""
SELECT customer_id, count(*) AS transactions, sum({_AMOUNT}) AS total_amount
FROM silver WHERE customer_id NOT IN (SELECT customer_id FROM cardholders WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""

DUPLICATE_CARDHOLDERS = _LAYERS + """
SELECT customer_id, count(*) AS row_count,
    count(DISTINCT (customer_id, first_name, last_name, email, transaction_limit, risk_score, customer_segment,
        country, updated_at)) AS versions,
    count(DISTINCT transaction_limit) > 1 AS limit_conflict
FROM cardholders GROUP BY customer_id HAVING count(*) >= 2"""

KAFKA_PARTITION_PROGRESS = _LAYERS + """
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
    max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
    min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp, count_if("key" IS NULL) AS null_keys
FROM bronze GROUP BY "partition\""""

DUPLICATE_TRANSACTION_IDS = _LAYERS + """
SELECT transaction_id, count(*) AS copies,
    list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses,
    count(DISTINCT amount) AS distinct_amounts, min(kafka_timestamp) AS first_kafka_timestamp,
    max(kafka_timestamp) AS last_kafka_timestamp
FROM silver GROUP BY transaction_id HAVING count(*) >= 2"""

LATE_TRANSACTIONS = _LAYERS + """
SELECT kafka_partition, kafka_offset, transaction_id, event_time, kafka_timestamp, m AS max_event_time_before,
    (epoch_us(m) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM (
    SELECT *, max(event_time) OVER (ORDER BY epoch_us(kafka_timestamp)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM silver
) WHERE event_time IS NOT NULL AND event_time < m - INTERVAL 5 MINUTE"""

DELIVERY_SUMMARY = _LAYERS + """
SELECT batch_id, count(DISTINCT alert_id) AS alerts, count(*) AS attempts, count_if(sent) AS sent,
    count_if(NOT sent) AS failed
FROM log GROUP BY batch_id"""

ALERT_DELIVERY_STATUS = _LAYERS + """
SELECT alert_id, max(alert_type) AS alert_type, count(*) AS attempts, bool_or(sent) AS delivered,
    min(attempted_at) FILTER (WHERE sent) AS first_sent_at, max(attempted_at) AS last_attempt_at,
    arg_max_null(CASE WHEN NOT sent THEN error END, (attempted_at, attempt_id)) AS last_error
FROM log GROUP BY alert_id"""

PENDING_NOTIFICATIONS = _LAYERS + """
SELECT a.alert_id, max(a.alert_type) AS alert_type, max(a.customer_email) AS recipient,
    coalesce((SELECT count(*) FROM log l WHERE l.alert_id = a.alert_id AND NOT l.sent), 0) AS failed_attempts
FROM (SELECT alert_id, alert_type, customer_email FROM hv UNION ALL
      SELECT alert_id, alert_type, customer_email FROM fraud) a
WHERE a.alert_id NOT IN (SELECT alert_id FROM log WHERE sent)
GROUP BY a.alert_id"""

KAFKA_SUBSCRIBE = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType"
FROM card_envelopes WHERE topic = 'card.authorizations'"""

EXPECTATION_METRICS_BY_ARRIVAL = _LAYERS + """
SELECT update_start, update_start + INTERVAL 15 MINUTE AS update_end, rule, action,
    CAST(passed AS BIGINT) AS passed, CAST(n - passed AS BIGINT) AS failed
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, kafka_timestamp) AS update_start, count(*) AS n,
        count_if(transaction_id IS NOT NULL) AS p1, count_if(customer_id IS NOT NULL) AS p2,
        count_if(card_number IS NOT NULL) AS p3, count_if(merchant_id IS NOT NULL) AS p4,
        count_if(coalesce(amount > 0 OR isnan(amount), false)) AS p5
    FROM parsed GROUP BY 1
) t,
LATERAL (VALUES ('valid_transaction_id', 'drop', p1), ('valid_customer_id', 'drop', p2),
    ('valid_card_number', 'drop', p3), ('valid_merchant_id', 'drop', p4), ('valid_amount', 'warn', p5))
    AS r(rule, action, passed)"""

INCREMENTAL_REFRESH = _LAYERS + "," + _MINUTES + """
SELECT table_name, CAST(rows_written AS BIGINT) AS rows_written FROM (
    SELECT 1 AS k, 'bronze_transactions' AS table_name, (SELECT count(*) FROM bronze) AS rows_written
    UNION ALL SELECT 2, 'bronze_watchlist', (SELECT count(*) FROM wl_lines)
    UNION ALL SELECT 3, 'silver_transactions', (SELECT count(*) FROM silver)
    UNION ALL SELECT 4, 'silver_watchlist', (SELECT count(*) FROM wl)
    UNION ALL SELECT 5, 'high_value_alerts', (SELECT count(*) FROM hv)
    UNION ALL SELECT 6, 'fraud_card_alerts', (SELECT count(*) FROM fraud)
    UNION ALL SELECT 7, 'transaction_count_by_minute',
        (SELECT count(*) FROM minutes, cut WHERE window_start + INTERVAL 1 MINUTE <= cut.w)
    UNION ALL SELECT 8, 'transaction_count_by_minute_sliding_window',
        (SELECT count(*) FROM slides, cut WHERE window_start + INTERVAL 5 MINUTE <= cut.w)
) ORDER BY k"""

_DECLARED_WATCHLIST_FIELDS = """'watchlist_id', 'watch_type', 'status', 'risk_level', 'action', 'reason_code',
    'reason_description', 'reported_by', 'country', 'city', 'effective_from'"""

BRONZE_WATCHLIST = _LAYERS + f"""
SELECT r.watchlist_id, r.watch_type, r.status, r.risk_level, r.action, r.reason_code, r.reason_description,
    r.reported_by, r.country, r.city, r.effective_from,
    (SELECT CASE WHEN count(*) > 0 THEN CAST(json_group_object(k, json_extract(l.obj, '$."' || k || '"')) AS VARCHAR) END
     FROM unnest(json_keys(l.obj)) AS t(k) WHERE k NOT IN ({_DECLARED_WATCHLIST_FIELDS})) AS _rescued_data,
    r.source_file, now() AS ingestion_timestamp
FROM wl_records r JOIN wl_lines l USING (source_file, line_number)"""

WATCHLIST_RESCUED_FIELDS = _LAYERS + f"""
SELECT source_file, line_number, k AS field_name, CAST(json_extract(obj, '$."' || k || '"') AS VARCHAR) AS field_value
FROM wl_lines, unnest(json_keys(obj)) AS t(k)
WHERE obj IS NOT NULL AND k NOT IN ({_DECLARED_WATCHLIST_FIELDS})"""

NOTIFICATION_DELIVERY = _LAYERS + """
, messages AS (
    SELECT alert_id, max(customer_email) AS recipient
    FROM (SELECT alert_id, customer_email FROM hv UNION ALL SELECT alert_id, customer_email FROM fraud)
    GROUP BY alert_id
),
listed AS (
    SELECT lower(trim(email)) AS address, min(reason) AS reason FROM suppressed_recipients
    WHERE email IS NOT NULL GROUP BY 1
)
SELECT m.alert_id, m.recipient,
    NOT (m.recipient IS NULL OR trim(m.recipient) = '' OR l.reason IS NOT NULL) AS sent,
    CASE WHEN m.recipient IS NULL OR trim(m.recipient) = '' THEN 'refused: no recipient address'
         WHEN l.reason IS NOT NULL THEN 'refused: recipient is suppressed (' || l.reason || ')' END AS error
FROM messages m LEFT JOIN listed l ON l.address = lower(trim(m.recipient))
WHERE m.alert_id NOT IN (SELECT alert_id FROM delivery_log WHERE sent)"""

REJECTED_TRANSACTION_RATES = _LAYERS + """
SELECT kafka_partition, time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS hour, count(*) AS records,
    count_if(transaction_id IS NULL OR customer_id IS NULL OR card_number IS NULL OR merchant_id IS NULL) AS rejected,
    count_if(transaction_id IS NULL OR customer_id IS NULL OR card_number IS NULL OR merchant_id IS NULL)
        / count(*) AS rejected_share
FROM parsed GROUP BY 1, 2"""

_ALERTS = _LAYERS + """, alerts AS (
    SELECT alert_id, alert_type, transaction_id, customer_id, customer_email, transaction_amount AS amount, currency,
        merchant_name, event_time FROM hv
    UNION ALL
    SELECT alert_id, alert_type, transaction_id, customer_id, customer_email, amount, currency, merchant_name,
        transaction_timestamp FROM fraud
)"""

# The columns that the definition fixes; the others come from any row with that address.
ALERT_DEDUP_FEED = _ALERTS + """
SELECT alert_id, max(alert_type) AS alert_type, count(*) AS alert_rows,
    min(customer_email) FILTER (WHERE trim(customer_email) <> '') AS customer_email
FROM alerts GROUP BY alert_id"""

NOTIFICATION_LATENCY = _ALERTS + """, waits AS (
    SELECT a.alert_type, epoch_us(l.sent_at) - epoch_us(a.happened_at) AS us
    FROM (SELECT alert_id, max(alert_type) AS alert_type, min(event_time) AS happened_at
          FROM alerts WHERE event_time IS NOT NULL GROUP BY alert_id) a
    JOIN (SELECT alert_id, min(attempted_at) AS sent_at FROM log WHERE sent GROUP BY alert_id) l USING (alert_id)
)
SELECT alert_type, count(*) AS delivered_alerts, quantile_disc(us, 0.5) / 1e6 AS median_seconds,
    quantile_disc(us, 0.95) / 1e6 AS p95_seconds, max(us) / 1e6 AS max_seconds
FROM waits GROUP BY alert_type"""

WATCHLIST_ENTRY_TIMING = _LAYERS + """, timed AS (
    SELECT *, (epoch_us(effective_from) - epoch_us(arrived_at)) / 1e6 AS ahead FROM wl
)
SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS entries,
    count(*) FILTER (WHERE ahead < 0) AS back_dated, count(*) FILTER (WHERE ahead > 0) AS future_dated,
    count(*) FILTER (WHERE effective_from IS NULL) AS undated,
    -avg(ahead) FILTER (WHERE ahead < 0) AS mean_back_dated_seconds,
    -min(ahead) FILTER (WHERE ahead < 0) AS max_back_dated_seconds,
    avg(ahead) FILTER (WHERE ahead > 0) AS mean_future_dated_seconds,
    max(ahead) FILTER (WHERE ahead > 0) AS max_future_dated_seconds
FROM timed GROUP BY source_file"""

SILVER_CUSTOMERS = """
SELECT customer_id, first_name, last_name, email, transaction_limit, risk_score, customer_segment, country,
    timezone('UTC', updated_at) AS updated_at
FROM cardholders
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, risk_score DESC NULLS LAST,
    transaction_limit DESC NULLS LAST, email DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    customer_segment DESC NULLS LAST, country DESC NULLS LAST) = 1"""

TRANSACTIONS_CURRENT = _LAYERS + """
SELECT transaction_id, customer_id, card_number, merchant_id, merchant_name, merchant_category, amount, currency,
    transaction_type, payment_channel, device_id, city, country, transaction_timestamp, is_international, status,
    kafka_partition, kafka_offset, kafka_timestamp, count(*) OVER (PARTITION BY transaction_id) AS records
FROM silver
QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1"""

COMMON_PURCHASE_POINTS = _LAYERS + """, listed AS (
    SELECT watchlist_id, min(effective_from) AS listed_at FROM wl WHERE effective_from IS NOT NULL GROUP BY watchlist_id
)
SELECT merchant_id, count(DISTINCT card_number) AS cards,
    count(DISTINCT card_number) FILTER (WHERE event_time < listed_at) AS later_listed_cards,
    later_listed_cards / cards AS later_listed_share
FROM silver LEFT JOIN listed ON card_number = watchlist_id
GROUP BY merchant_id HAVING later_listed_cards > 0"""

ALERT_DELIVERY_REFRESH = _ALERTS + """, feed AS (
    SELECT alert_id, max(alert_type) AS alert_type, min(customer_email) FILTER (WHERE trim(customer_email) <> '') AS address
    FROM alerts GROUP BY alert_id
), tried AS (SELECT alert_id, bool_or(sent) AS sent FROM delivery_log GROUP BY alert_id),
refused AS (SELECT DISTINCT lower(trim(email)) AS address FROM suppressed_recipients WHERE email IS NOT NULL),
judged AS (
    SELECT f.alert_type, coalesce(t.sent, false) AS done, t.alert_id IS NOT NULL AS before,
        f.address IS NOT NULL AND r.address IS NULL AS accepted
    FROM feed f LEFT JOIN tried t USING (alert_id) LEFT JOIN refused r ON r.address = lower(trim(f.address))
)
SELECT type AS alert_type, count(alert_type) AS alerts, count_if(done) AS already_delivered,
    count_if(NOT done AND NOT before) AS first_attempts, count_if(NOT done AND before) AS retries,
    count_if(NOT done AND accepted) AS sent, count_if(NOT done AND NOT accepted) AS failed
FROM (VALUES ('HIGH_VALUE_TRANSACTION'), ('FRAUD_WATCHLIST_MATCH')) types(type) LEFT JOIN judged ON alert_type = type
GROUP BY type"""


ALERT_ROLLUP = _LAYERS + f""", alerts AS (
    SELECT alert_type, country, city, customer_id, transaction_amount AS amount FROM hv
    UNION ALL
    SELECT alert_type, transaction_country, transaction_city, customer_id, amount FROM fraud
)
SELECT 0 AS level, NULL AS alert_type, NULL AS country, NULL AS city, count(*) AS alerts, count(DISTINCT customer_id) AS customers,
    sum({_AMOUNT}) AS total_amount
FROM alerts HAVING count(*) > 0
UNION ALL SELECT 1, alert_type, NULL, NULL, count(*), count(DISTINCT customer_id), sum({_AMOUNT}) FROM alerts GROUP BY alert_type
UNION ALL SELECT 2, alert_type, country, NULL, count(*), count(DISTINCT customer_id), sum({_AMOUNT}) FROM alerts GROUP BY alert_type, country
UNION ALL SELECT 3, alert_type, country, city, count(*), count(DISTINCT customer_id), sum({_AMOUNT}) FROM alerts GROUP BY alert_type, country, city"""

HIGH_VALUE_ALERTS_AS_OF = _LAYERS + """, versions AS (
    SELECT customer_id, timezone('UTC', updated_at) AS since, transaction_limit FROM cardholders
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY risk_score DESC NULLS LAST, transaction_limit DESC NULLS LAST) = 1
), judged AS (
    SELECT s.rowid, s.*, v.since, v.transaction_limit FROM (SELECT *, row_number() OVER () AS rowid FROM silver) s JOIN versions v USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY s.rowid ORDER BY coalesce(since <= event_time, true) DESC,
        CASE WHEN coalesce(since <= event_time, true) THEN -epoch_us(since) ELSE epoch_us(since) END) = 1
)
SELECT kafka_partition, kafka_offset, 'ALERT-' || transaction_id AS alert_id, transaction_id, customer_id, amount AS transaction_amount,
    transaction_limit, since AS limit_updated_at, event_time
FROM judged WHERE amount > transaction_limit OR (isnan(amount) AND transaction_limit IS NOT NULL)"""

CARD_COUNTRY_HOPS = _LAYERS + r""", uses AS (
    SELECT card_number, transaction_id, country, event_time, lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS place FROM silver
    WHERE payment_channel IN ('POS', 'CONTACTLESS', 'ATM') AND event_time IS NOT NULL AND trim(country) <> ''
    QUALIFY row_number() OVER (PARTITION BY card_number, transaction_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1
), pairs AS (
    SELECT card_number, transaction_id AS from_transaction_id, lead(transaction_id) OVER w AS to_transaction_id, country AS from_country,
        lead(country) OVER w AS to_country, event_time AS from_time, lead(event_time) OVER w AS to_time, place, lead(place) OVER w AS to_place
    FROM uses WINDOW w AS (PARTITION BY card_number ORDER BY event_time, transaction_id)
)
SELECT card_number, from_transaction_id, to_transaction_id, from_country, to_country, from_time, to_time,
    (epoch_us(to_time) - epoch_us(from_time)) / 1e6 AS seconds_apart
FROM pairs WHERE place <> to_place AND to_time - from_time <= INTERVAL 60 MINUTE"""

CARD_VELOCITY_ALERTS = _LAYERS + """, uses AS (
    SELECT card_number, transaction_id, min(event_time) AS used_at FROM silver WHERE event_time IS NOT NULL GROUP BY ALL
), rapid AS (
    SELECT card_number, used_at FROM uses
    QUALIFY count(*) OVER (PARTITION BY card_number ORDER BY used_at RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) >= 3
), bursts AS (
    SELECT card_number, used_at AS alert_time FROM (SELECT *, lag(used_at) OVER (PARTITION BY card_number ORDER BY used_at) AS before FROM rapid)
    WHERE before IS NULL OR used_at - before > INTERVAL 10 MINUTE
)
SELECT card_number, alert_time, count(*) AS uses, list_sort(list(transaction_id)) AS transaction_ids
FROM bursts JOIN uses USING (card_number) WHERE used_at BETWEEN alert_time - INTERVAL 10 MINUTE AND alert_time
GROUP BY card_number, alert_time"""

CARD_SESSIONS = _LAYERS + "," + _MINUTES + f""", marked AS (
    SELECT card_number, event_time, amount, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS first
    FROM silver WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY card_number ORDER BY event_time)
), numbered AS (
    SELECT *, sum(first::INT) OVER (PARTITION BY card_number ORDER BY event_time) AS session FROM marked
)
SELECT card_number, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end, count(*) AS transactions,
    sum({_AMOUNT}) AS total_amount
FROM numbered, cut GROUP BY card_number, session, cut.w HAVING session_end <= cut.w"""
