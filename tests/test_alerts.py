"""Alert rules on hand-made rows: limits, watchlist matching, repeats and time bounds."""

import datetime as dt

from cardwatch.operators import joins
from cardwatch.operators.alerts import distinct_fraud_alerts, fraud_card_alerts, high_value_alerts, records_of_listed_cards
from cardwatch.plans.layers import Layers
from helpers import cardholder_rows, silver_rows, watchlist_rows

TS = "2026-03-10T12:00:00Z"


def customers(spark):
    # made-up cardholders for the test
    return cardholder_rows(
        spark,
        [
            {"customer_id": "C1", "first_name": "Ann", "last_name": None, "email": "ann@example.com",
             "transaction_limit": 100.0, "updated_at": dt.datetime(2026, 1, 1)},
            {"customer_id": "C2", "first_name": None, "last_name": None, "email": None,
             "transaction_limit": None, "updated_at": dt.datetime(2026, 1, 1)},
            {"customer_id": "C3", "first_name": "Bo", "last_name": "Li", "email": "bo@example.com",
             "transaction_limit": 50.0, "updated_at": dt.datetime(2026, 1, 1)},
            {"customer_id": "C3", "first_name": "Bo", "last_name": "Li", "email": "bo@example.com",
             "transaction_limit": 50.0, "updated_at": dt.datetime(2026, 1, 1)},
        ],
    )


def test_high_value_rules(spark):
    tx = silver_rows(
        spark,
        [
            {"transaction_id": "T1", "customer_id": "C1", "card_number": "x", "merchant_id": "m", "amount": 100.0},
            {"transaction_id": "T2", "customer_id": "C1", "card_number": "x", "merchant_id": "m", "amount": 100.01},
            {"transaction_id": "T3", "customer_id": "C2", "card_number": "x", "merchant_id": "m", "amount": 1e9},
            {"transaction_id": "T4", "customer_id": "C9", "card_number": "x", "merchant_id": "m", "amount": 1e9},
            {"transaction_id": "T5", "customer_id": "C1", "card_number": "x", "merchant_id": "m", "amount": None},
            {"transaction_id": "T6", "customer_id": "C1", "card_number": "x", "merchant_id": "m",
             "amount": float("nan")},
            {"transaction_id": "T7", "customer_id": "C3", "card_number": "x", "merchant_id": "m", "amount": 60.0},
            {"transaction_id": "T8", "customer_id": " C1", "card_number": "x", "merchant_id": "m", "amount": 1e9},
        ],
    )
    rows = high_value_alerts(tx, customers(spark)).collect()
    ids = sorted(r.alert_id for r in rows)
    # equal amount, NULL limit, unknown or padded customer and NULL amount raise nothing;
    # NaN exceeds every limit; a repeated cardholder row repeats the alert
    assert ids == ["ALERT-T2", "ALERT-T6", "ALERT-T7", "ALERT-T7"]
    t2 = next(r for r in rows if r.alert_id == "ALERT-T2")
    assert t2.customer_name == "Ann" and t2.alert_type == "HIGH_VALUE_TRANSACTION"


def test_fraud_match_rules(spark):
    tx = silver_rows(
        spark,
        [
            {"transaction_id": "T1", "customer_id": "C1", "card_number": "CARD1", "merchant_id": "m",
             "transaction_timestamp": TS},
            {"transaction_id": "T2", "customer_id": "C1", "card_number": "card1", "merchant_id": "m",
             "transaction_timestamp": TS},
            {"transaction_id": "T3", "customer_id": "C9", "card_number": "CARD1", "merchant_id": "m",
             "transaction_timestamp": TS},
            {"transaction_id": "T4", "customer_id": "C1", "card_number": "CARD2", "merchant_id": "m",
             "transaction_timestamp": None},
        ],
    )
    wl = watchlist_rows(
        spark,
        [
            {"watchlist_id": "CARD1", "status": "INACTIVE", "effective_from": dt.datetime(2027, 1, 1)},
            {"watchlist_id": "CARD1", "status": "ACTIVE", "effective_from": dt.datetime(2026, 3, 1)},
            {"watchlist_id": "CARD2", "status": "ACTIVE", "effective_from": dt.datetime(2026, 3, 1)},
        ],
    )
    alerts = fraud_card_alerts(tx, wl, customers(spark))
    ids = sorted(r.alert_id for r in alerts.collect())
    # lower-case transaction cards never match; unknown customers raise nothing;
    # inactive and future entries still alert; a NULL event time still matches
    assert ids == ["FRAUD-T1-CARD1", "FRAUD-T1-CARD1", "FRAUD-T4-CARD2"]
    counted = {r.alert_id: r.alert_rows for r in distinct_fraud_alerts(alerts).collect()}
    assert counted == {"FRAUD-T1-CARD1": 2, "FRAUD-T4-CARD2": 1}

    narrowed = fraud_card_alerts(tx, wl, customers(spark), active_only=True, effective_only=True).collect()
    assert [r.alert_id for r in narrowed] == ["FRAUD-T1-CARD1"]

    bounded = fraud_card_alerts(tx, wl, customers(spark), validity="7 days").collect()
    assert bounded == []  # 9 days after the entry took effect
    bounded = fraud_card_alerts(tx, wl, customers(spark), validity="9 days 12 hours").collect()
    assert [r.alert_id for r in bounded] == ["FRAUD-T1-CARD1"]  # both interval ends are included


def test_salted_join_gives_the_same_alerts(spark, small_tables):

    L = Layers(spark, small_tables)
    plain = fraud_card_alerts(L.silver_transactions, L.silver_watchlist, L.cardholders).drop("alert_timestamp")
    salted = fraud_card_alerts(
        L.silver_transactions, L.silver_watchlist, L.cardholders, salt_buckets=8
    ).drop("alert_timestamp")
    assert plain.count() > 0
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))


def test_alerts_are_the_same_without_any_broadcast(spark, small_tables, monkeypatch):
    def alert_ids():
        L = Layers(spark, small_tables)
        return [sorted(r[0] for r in df.select("alert_id").collect()) for df in (L.high_value_alerts, L.fraud_card_alerts)]

    broadcast = alert_ids()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert alert_ids() == broadcast


def test_only_records_whose_card_is_surely_unlisted_are_left_unparsed(spark, monkeypatch):
    # made-up payloads; the card of the first six is 4000 or can only be told by parsing
    payloads = [
        '{"card_number": "4000"}',
        '{"card_number":"4000","note":"5000"}',
        r'{"card_number": "4\u0030\u0030\u0030"}',
        r'{"card_number": "5000", "card\u005fnumber": "4000"}',
        '{"card_number": 4000}',
        '{"card_number": "5000", "card_number": "4000"}',
        '{"card_number": "5000"}',
        '{"note": "4000", "card_number" : "5000"}',
    ]
    bronze = spark.createDataFrame(list(enumerate(payloads)), "n int, value string")
    listed = watchlist_rows(spark, [{"watchlist_id": "4000"}, {"watchlist_id": "4000"}, {"watchlist_id": None}])
    assert sorted(r.n for r in records_of_listed_cards(bronze, listed).collect()) == [0, 1, 2, 3, 4, 5]
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)  # too many ids
    assert records_of_listed_cards(bronze, listed).count() == len(payloads)
