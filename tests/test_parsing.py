"""Payload, time and text functions on small hand-built rows, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch.functions.parsing import decode_utf8, effective_from_time, event_time, read_at_once
from cardwatch.functions.render import html_escape, mask_card, money
from cardwatch.operators.bronze import bronze_transactions
from cardwatch.operators.quality import expectation_metrics
from cardwatch.operators.silver import parsed_transactions, silver_transactions
from cardwatch.schemas import ENVELOPE_SCHEMA

IDS = '"transaction_id":"T{n}","customer_id":"C1","card_number":"4000","merchant_id":"M1"'


def envelopes(spark, values):
    rows = [
        (b"C1", v if isinstance(v, (bytes, type(None))) else v.encode("utf-8"), "card.authorizations", 0, i,
         dt.datetime(2026, 3, 2, 10, 0, i % 60), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_decode_utf8_gives_null_for_invalid_bytes(spark):
    df = spark.createDataFrame([(b"abc",), (b"\xc3\x28",), (None,)], "b binary")
    assert [r[0] for r in df.select(decode_utf8(F.col("b"))).collect()] == ["abc", None, None]


def test_bronze_keeps_every_record_and_its_metadata(spark):
    env = envelopes(spark, ['{"a":1}', None, b"\xff\xfe", ""])
    out = bronze_transactions(env).orderBy("offset").collect()
    assert [r.value for r in out] == ['{"a":1}', None, None, ""]
    assert [r.offset for r in out] == [0, 1, 2, 3]
    assert all(r.topic == "card.authorizations" and r.ingestion_timestamp is not None for r in out)


def test_payload_field_rules(spark):
    # made-up payloads for the test, some deliberately mistyped
    values = [
        "{" + IDS.format(n=1) + ',"amount":12.5,"is_international":true}',
        "{" + IDS.format(n=2) + ',"amount":"12.5","is_international":"true"}',
        "{" + IDS.format(n=3) + ',"amount":NaN}',
        "{" + IDS.format(n=4) + ',"amount":"NaN"}',
        "{" + IDS.format(n=5) + ',"Amount":3,"merchant_name":  "  padded "}',
        '{"transaction_id":1234567890123,"customer_id":"C1","card_number":4000,"merchant_id":"M1"}',
    ]
    rows = {r.kafka_offset: r for r in parsed_transactions(bronze_transactions(envelopes(spark, values))).collect()}
    assert rows[0].amount == 12.5 and rows[0].is_international is True
    assert rows[1].amount is None and rows[1].is_international is None and rows[1].transaction_id == "T2"
    assert rows[2].amount != rows[2].amount  # the bare NaN token is a NaN amount
    assert rows[3].amount is None  # a quoted "NaN" is a string, the wrong type
    assert rows[4].amount is None and rows[4].merchant_name == "  padded "
    assert rows[5].transaction_id == "1234567890123" and rows[5].card_number == "4000"


def test_text_fields_keep_the_digits_of_their_own_member(spark):
    # made-up payload for the test
    value = '{"extra":{"customer_id":5.10},"note":"\\"customer_id\\": 1.10","transaction_id":"T1","customer_id":7.20,"card_number":4e3,"merchant_id":12345678901234567890123}'
    row = silver_transactions(bronze_transactions(envelopes(spark, [value]))).first()
    assert (row.transaction_id, row.customer_id, row.card_number, row.merchant_id) == ("T1", "7.20", "4e3", "12345678901234567890123")


def test_payloads_read_at_once_equal_those_checked_field_by_field(spark):
    # made-up payloads for the test, some deliberately mistyped or corrupted
    expected = ['"amount":12.50', '"amount":-3', '"amount": 0.1', '"amount":null', '"is_international":false', '"city":"a\\"b\\u00e9"', '"city":null',
                '"schema_version":2,"test":true', '"city":"x","city":"y"', '"Amount":"5"', '"amount":98765432109876543210.123456789']
    checked = ['"amount":"12.5"', '"amount":-0', '"amount":-0.0', '"amount":1e3', '"amount":NaN', '"is_international":"true"', '"city":7.50', '"city":{"a":1}',
               '"city":true', '"\\u0061mount":4', '"amount":012', '"extra":[1]', '"amount":5}{', '"amount":5} x', "'city':'x'", '"amount":5,']
    rest = expected + checked
    texts = ["{" + IDS.format(n=n) + "," + more + "}" for n, more in enumerate(rest)]
    # a space before the object changes nothing but keeps it from being read at once
    spaced = [" " + text for text in texts]
    at_once = spark.createDataFrame([(t,) for t in texts + spaced], "t string").select(read_at_once(F.col("t"))).collect()
    assert [r[0] for r in at_once] == [True] * len(expected) + [False] * (len(checked) + len(texts))

    def parsed(values):
        rows = parsed_transactions(bronze_transactions(envelopes(spark, values))).drop("value").orderBy("kafka_offset").collect()
        return [str([r[c] for c in r.__fields__ if "ingestion" not in c]) for r in rows]

    assert parsed(texts) == parsed(spaced)


def test_malformed_payloads_are_dropped_and_counted(spark):
    # made-up payloads for the test, deliberately corrupted
    values = [
        "{" + IDS.format(n=1) + ',"amount":5}',
        '{"transaction_id":"T2","customer_id":"C1"',  # truncated
        "[{" + IDS.format(n=3) + "}]",  # wrapped in an array
        "",
        None,
        b"\xff" + ("{" + IDS.format(n=6) + "}").encode(),  # invalid UTF-8
        "{" + IDS.format(n=7).replace('"customer_id":"C1"', '"customer_id":""') + ',"amount":0}',
        "{" + IDS.format(n=8).replace('"card_number":"4000"', '"card_number":null') + "}",
    ]
    bronze = bronze_transactions(envelopes(spark, values))
    kept = sorted(r.transaction_id for r in silver_transactions(bronze).collect())
    assert kept == ["T1", "T7"]  # an empty id passes; a NULL one does not
    metrics = {r.rule: (r.passed, r.failed) for r in expectation_metrics(parsed_transactions(bronze)).collect()}
    assert metrics["valid_transaction_id"] == (3, 5)
    assert metrics["valid_card_number"] == (2, 6)
    assert metrics["valid_amount"] == (1, 7)  # amount 0 and missing amounts fail
    assert all(p + f == len(values) for p, f in metrics.values())


def test_event_time_shapes(spark):
    texts = [
        "2026-03-04T10:15:30.123Z",
        "2026-03-04T10:15:30",
        "2026-03-04T10:15:30+02:00",
        "2026-03-04 10:15:30",
        "1772619330000",
        "04/03/2026 10:15:30",
        "2026-02-30T10:00:00Z",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(event_time(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2026, 3, 4, 10, 15, 30, 123000)
    assert got[1] == dt.datetime(2026, 3, 4, 10, 15, 30)
    assert got[2] == dt.datetime(2026, 3, 4, 8, 15, 30)
    assert got[3] == dt.datetime(2026, 3, 4, 10, 15, 30)
    assert got[4:] == [None, None, None, None]


def test_event_time_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-04T10:15:30",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = df.select(F.unix_micros(event_time(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2026, 3, 4, 10, 15, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_effective_from_shapes(spark):
    texts = ["05-JAN-2024 10:00:00", "05-jan-2024 10:00:00", "5-Jan-2024 10:00:00", "31-Feb-2024 10:00:00",
             "2024-01-05T10:00:00", " 05-Jan-2024 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(effective_from_time(F.col("t"))).collect()]
    assert got[:2] == [dt.datetime(2024, 1, 5, 10)] * 2
    assert got[2:] == [None] * 5


def test_html_escape_and_masking(spark):
    df = spark.createDataFrame([("<b>A&B</b> \"q\" 'x'", "9000000000200804", 1234.5)], "s string, card string, a double")
    r = df.select(html_escape(F.col("s")), mask_card(F.col("card")), money(F.col("a"))).first()
    assert r[0] == "&lt;b&gt;A&amp;B&lt;/b&gt; &quot;q&quot; &#x27;x&#x27;"
    assert r[1] == "**** 0804"
    assert r[2] == "1,234.50"
