"""Input that is nearly right is not taken for right, and long runs are reported whole."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.parsing import event_time
from cardwatch.operators.bronze import watchlist_records
from cardwatch.operators.silver import parsed_transactions
from cardwatch.sources.kafka import kafka_options, replay_topic
from cardwatch.schemas import ENVELOPE_SCHEMA
from cardwatch.streaming.runs import run_available


def _parse(spark, payload):
    row = (None, payload, "t", 0, 0, dt.datetime(2026, 3, 1), 0, dt.datetime(2026, 3, 1))
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, ingestion_timestamp timestamp"
    return parsed_transactions(spark.createDataFrame([row], schema)).first()


@pytest.mark.parametrize("payload", ['{"city":"x"} xyz', '{"city":"x"}{"city":"y"}', "{'city':'x'}", '[{"city":"x"}]', '{"city":"x"},0', "null", "", None])
def test_text_that_is_not_one_object_has_no_fields(spark, payload):
    assert _parse(spark, payload).city is None


def test_wrong_types_empty_only_their_own_field(spark):
    row = _parse(spark, '{"transaction_id":true,"city":{"a":1},"country":["T"],"status":"ok","is_international":"true","amount":"Infinity"}')
    assert (row.transaction_id, row.city, row.country, row.is_international, row.amount, row.status) == (None,) * 5 + ("ok",)


def test_numbers_keep_their_digits_in_text_fields(spark):
    row = _parse(spark, '{"city":1.50,"country":1E5,"status":7,"amount":12.5,"is_international":true}')
    assert (row.city, row.country, row.status, row.amount, row.is_international) == ("1.50", "1E5", "7", 12.5, True)


def test_only_the_bare_token_is_a_nan_amount(spark):
    bare = _parse(spark, '{"amount":NaN,"city":"\\"amount\\":\\"1\\""}')
    assert bare.amount != bare.amount
    assert _parse(spark, '{"amount":"NaN"}').amount is None


def test_event_time_rejects_a_trailing_line_break(spark):
    texts = spark.createDataFrame([("2026-03-04T10:15:30Z",), ("2026-03-04T10:15:30Z\n",)], "t string")
    assert [r[0] is None for r in texts.select(event_time(F.col("t"))).collect()] == [False, True]


def test_watchlist_line_with_trailing_text_has_no_fields(spark):
    lines = spark.createDataFrame([('{"status":"a","x":1} xyz',), ('{"status":"b","x":1}',)], "line string")
    found = sorted((r.status or "", r._rescued_data or "") for r in watchlist_records(lines).collect())
    assert found == [("", ""), ("b", '{"x":1}')]


def test_kafka_reader_keeps_the_default_for_lost_offsets():
    # made-up settings
    options = kafka_options({"bootstrap_servers": "b:9092", "api_key": "k", "api_secret": "s", "topic": "t"})
    assert "failOnDataLoss" not in options


def test_replay_keeps_every_topic_unless_one_is_named(spark):
    rows = [(None, None, topic, 0, 0, dt.datetime(2026, 3, 1), 0) for topic in ("a", "b")]
    records = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    assert replay_topic(records).count() == 2 and replay_topic(records, "a").count() == 1


def test_a_run_of_many_batches_is_counted_whole(spark, tmp_path):
    files = 105  # a query itself remembers only its latest 100 batches
    source = str(tmp_path / "in")
    spark.range(files).repartitionByRange(files, "id").write.parquet(source)
    count = len([f for f in os.listdir(source) if f.endswith(".parquet")])
    stream = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1).parquet(source)
    run = run_available(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert count > 100 and len(run.batches) >= count and run.rows_written == files
