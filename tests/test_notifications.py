"""Rendering laws of the alert e-mails on the real tables and on hand-made rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from cardwatch.operators.notify import fraud_notifications, high_value_notifications
from cardwatch.plans import jobs
from cardwatch.schemas import FRAUD_ALERT_COLUMNS


def fraud_row(**overrides):
    row = {c: None for c in FRAUD_ALERT_COLUMNS}
    row.update(
        alert_id="FRAUD-T1-9000000000200804", alert_type="FRAUD_WATCHLIST_MATCH", transaction_id="T1",
        customer_id="C1", customer_email="ann@example.com", customer_name="Ann", card_number="9000000000200804",
        amount=1234.5, currency="USD", merchant_name="<b>A&B</b>", transaction_city=None,
        transaction_timestamp=dt.datetime(2026, 3, 4, 10, 0), watchlist_id="9000000000200804",
    )
    row.update(overrides)
    return row


def fraud_frame(spark, rows):
    schema = ", ".join(
        f"{c} {'double' if c == 'amount' else 'timestamp' if c in ('alert_timestamp', 'transaction_timestamp', 'watchlist_effective_from') else 'string'}"
        for c in FRAUD_ALERT_COLUMNS
    )
    return spark.createDataFrame([tuple(r[c] for c in FRAUD_ALERT_COLUMNS) for r in rows], schema)


def test_fraud_message_laws_on_hand_made_rows(spark):
    # made-up alert rows; the second repeats the alert id with a line break in the id text
    rows = [fraud_row(), fraud_row(), fraud_row(alert_id="FRAUD-T2\n-X", transaction_id="T2\nBcc: x@example.com",
                                                 card_number=None, amount=float("nan"), customer_name=None)]
    out = {r.alert_id: r for r in fraud_notifications(fraud_frame(spark, rows)).collect()}
    assert len(out) == 2
    first = out["FRAUD-T1-9000000000200804"]
    assert "9000000000200804" not in first.body_html and "**** 0804" in first.body_html
    assert "&lt;b&gt;A&amp;B&lt;/b&gt;" in first.body_html and "<b>A&B</b>" not in first.body_html
    assert "1,234.50 USD" in first.body_html
    assert "None" not in first.body_html and "null" not in first.body_html
    assert first.recipient == "ann@example.com"
    second = out["FRAUD-T2\n-X"]
    assert "\n" not in second.subject and "\r" not in second.subject
    assert "not available" in second.body_html


def test_messages_over_real_tables(spark, small_tables):
    for job, kind in ((jobs.fraud_notifications, "fraud"), (jobs.high_value_notifications, "hv")):
        msgs = job(spark, small_tables)
        assert msgs.columns == ["alert_id", "recipient", "subject", "body_html"]
        rows = msgs.collect()
        assert len(rows) == len({r.alert_id for r in rows})
        for r in rows:
            assert r.subject and not re.search(r"[\r\n]", r.subject)
            assert r.body_html.startswith("<!DOCTYPE html>")
            assert ">None<" not in r.body_html and ">null<" not in r.body_html
        if kind == "fraud":
            cards = {x.card_number for x in jobs.fraud_card_alerts(spark, small_tables).select("card_number").collect()}
            for r in rows:
                assert not any(c and len(c) > 4 and c in r.body_html for c in cards)
    distinct = jobs.high_value_alerts(spark, small_tables).select(F.countDistinct("alert_id")).first()[0]
    assert jobs.high_value_notifications(spark, small_tables).count() == distinct


def test_high_value_amounts_have_two_decimals(spark, small_tables):
    msgs = high_value_notifications(jobs.high_value_alerts(spark, small_tables)).collect()
    for r in msgs:
        amounts = re.findall(r"<th align=\"left\">Amount</th><td>([^<]*)</td>", r.body_html)
        assert amounts and (amounts[0] in ("not available",) or re.match(r"^(-?[\d,]+\.\d{2}|NaN)( |$)", amounts[0]))
