"""Sending from the executors with a fake transport, and the delivery log."""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch.operators.delivery import (
    SuppressionListTransport,
    Transport,
    TransportError,
    alert_delivery_status,
    attempt_rows,
    delivery_summary,
    notification_delivery,
    undelivered,
)
from cardwatch.plans import jobs
from cardwatch.schemas import DELIVERY_LOG_SCHEMA


class RefusingTransport(Transport):
    """Made-up transport for the test: refuses addresses on a fixed list, accepts the rest."""

    def send(self, message):
        if message["recipient"] in ("bad@example.com", None):
            raise TransportError("550 mailbox unavailable")


def messages(spark):
    # made-up messages and addresses for the test
    rows = [
        ("A1", "ok@example.com", "s", "<p>x</p>"),
        ("A2", "bad@example.com", "s", "<p>x</p>"),
        ("A3", None, "s", "<p>x</p>"),
        ("A4", "ok2@example.com", "s", "<p>x</p>"),
    ]
    return spark.createDataFrame(rows, "alert_id string, recipient string, subject string, body_html string")


def log_frame(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_LOG_SCHEMA)


def test_failures_do_not_stop_others_and_sent_alerts_are_skipped(spark):
    t = dt.datetime(2026, 3, 2)
    log = log_frame(spark, [(1, 7, "A4", "X", "ok2@example.com", t, True, None)])
    got = {r.alert_id: (r.sent, r.error) for r in notification_delivery(messages(spark), log, RefusingTransport).collect()}
    assert set(got) == {"A1", "A2", "A3"}
    assert got["A1"] == (True, None)
    assert got["A2"][0] is False and got["A2"][1]
    assert got["A3"][0] is False and got["A3"][1]


def test_replayed_batch_sends_nothing_already_attempted(spark):
    empty = log_frame(spark, [])
    first = notification_delivery(messages(spark), empty, RefusingTransport)
    types = messages(spark).select("alert_id", F.lit("HIGH_VALUE_TRANSACTION").alias("alert_type"))
    # evaluate the sends once, as the delivery job does when it writes the log
    log = spark.createDataFrame(attempt_rows(first, 5, types).collect(), DELIVERY_LOG_SCHEMA)
    assert undelivered(messages(spark), log, batch_id=5).count() == 0
    retry = {r.alert_id for r in undelivered(messages(spark), log).collect()}
    assert retry == {"A2", "A3"}
    summary = delivery_summary(log).first()
    assert (summary.alerts, summary.attempts, summary.sent, summary.failed) == (4, 4, 2, 2)
    status = {r.alert_id: r for r in alert_delivery_status(log).collect()}
    assert status["A1"].delivered and status["A1"].last_error is None
    assert not status["A2"].delivered and status["A2"].last_error


def test_suppression_transport_over_real_tables(spark, small_tables):
    results = jobs.notification_delivery(spark, small_tables).collect()
    assert len(results) == len({r.alert_id for r in results})
    sent_before = {r.alert_id for r in jobs.Layers(spark, small_tables).delivery_log.where("sent").collect()}
    assert not sent_before & {r.alert_id for r in results}
    suppressed = {
        r.email.strip().lower() for r in jobs.Layers(spark, small_tables).suppressed_recipients.collect()
    }
    for r in results:
        refused = r.recipient is None or not r.recipient.strip() or r.recipient.strip().lower() in suppressed
        assert r.sent is (not refused)
        assert (r.error is None) is r.sent


def test_stand_in_transport_rules():
    t = SuppressionListTransport()
    t.send({"recipient": "a@example.com", "suppressed": None})
    for message in ({"recipient": " "}, {"recipient": None}, {"recipient": "a@example.com", "suppressed": "complaint"}):
        try:
            t.send(message)
        except TransportError:
            continue
        raise AssertionError(f"accepted {message}")


def test_delivery_stream_sends_once_and_replay_sends_nothing(spark, small_tables):
    import os
    import tempfile

    from cardwatch.operators.notify import high_value_notifications
    from cardwatch.streaming.delivery import delivery_handler, deliver_stream, read_log

    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    alerts_dir = os.path.join(root, "alerts")
    jobs.high_value_alerts(spark, small_tables).write.parquet(alerts_dir)
    schema = spark.read.parquet(alerts_dir).schema
    log_path = os.path.join(root, "log")
    stream = spark.readStream.schema(schema).parquet(alerts_dir)
    run = deliver_stream(stream, high_value_notifications, log_path, os.path.join(root, "ckpt"), RefusingTransport)
    log = read_log(spark, log_path)
    ids = {r.alert_id for r in jobs.high_value_alerts(spark, small_tables).select("alert_id").collect()}
    assert {r.alert_id for r in log.collect()} == ids
    assert log.count() == len(ids)  # one attempt per alert id

    # replaying the same micro-batch (same batch id) makes no new attempt
    handler = delivery_handler(high_value_notifications, log_path, RefusingTransport)
    handler(spark.read.parquet(alerts_dir), run.batches[0])
    assert read_log(spark, log_path).count() == len(ids)
    # a later batch with the same alerts retries only the failed ones
    handler(spark.read.parquet(alerts_dir), run.batches[0] + 1)
    failed = {r.alert_id for r in log.where("NOT sent").collect()}
    assert read_log(spark, log_path).count() == len(ids) + len(failed)


def test_smtp_transport_builds_messages_without_a_server(monkeypatch):
    import smtplib

    from cardwatch.operators import delivery as D

    sent = []

    class FakeSMTP:
        """Made-up stand-in for an SMTP connection; no network is used."""

        def __init__(self, host, port, timeout):
            self.host, self.port = host, port

        def starttls(self, context=None):
            sent.append("starttls")

        def login(self, user, password):
            sent.append(("login", user))

        def send_message(self, mail):
            if mail["To"] == "bounce@example.com":
                raise smtplib.SMTPRecipientsRefused({"bounce@example.com": (550, b"no such user")})
            sent.append(mail)

        def quit(self):
            sent.append("quit")

    monkeypatch.setattr(D.smtplib, "SMTP", FakeSMTP)
    # made-up credentials and addresses for the test
    transport = D.SmtpTransport("mail.example.com", 587, "alerts@example.com", "user", "secret")
    transport.open()
    message = {"alert_id": "ALERT-T1", "recipient": " ann@example.com ", "subject": "s", "body_html": "<p>x</p>"}
    transport.send(message)
    try:
        transport.send({**message, "recipient": "bounce@example.com"})
        raise AssertionError("a refused recipient must raise")
    except D.TransportError as exc:
        assert str(exc)
    transport.close()
    mails = [m for m in sent if not isinstance(m, (str, tuple))]
    assert len(mails) == 1 and mails[0]["To"] == "ann@example.com"
    assert mails[0]["Message-ID"] == D.message_id("ALERT-T1", "example.com")
    assert sent[0] == "starttls" and sent[1] == ("login", "user") and sent[-1] == "quit"


def test_second_update_sends_only_what_failed(spark, small_tables):
    from cardwatch.streaming.delivery import ATTEMPTS, read_log, refresh_and_deliver

    class FullMailbox(Transport):
        """Made-up transport for the test: refuses some addresses."""

        def send(self, message):
            if not message["recipient"] or message["recipient"] < "f":
                raise TransportError("552 mailbox full")

    pipeline = jobs._pipeline(spark, small_tables)
    history = lambda: log_frame(spark, [])
    first = {r.alert_type: r for r in refresh_and_deliver(pipeline, history, FullMailbox).collect()}
    second = {r.alert_type: r for r in refresh_and_deliver(pipeline, history, SuppressionListTransport).collect()}
    assert len(first) == 2 and sum(r.failed for r in first.values()) > 0
    for kind, r in second.items():
        before = first[kind]
        assert (before.first_attempts, before.retries, before.already_delivered) == (before.alerts, 0, 0)
        assert (r.alerts, r.already_delivered, r.first_attempts, r.retries) == (before.alerts, before.sent, 0, before.failed)
        assert r.sent + r.failed == r.retries
    log = read_log(spark, pipeline.lake.table_path(ATTEMPTS))
    assert log.groupBy("batch_id", "alert_id").count().where("count > 1").count() == 0
    assert log.where("sent").groupBy("alert_id").count().where("count > 1").count() == 0
