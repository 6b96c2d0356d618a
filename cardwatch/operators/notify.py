"""E-mail rendering for alerts, as column expressions evaluated on the executors.

One message per ``alert_id``. Every value taken from data is HTML-escaped, a
missing value prints a fallback wording, subjects hold no line break, and card
numbers are shown masked to their last four digits, also inside ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.render import FALLBACK, html_escape, mask_card, money, or_fallback, single_line

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _one_row_per_alert(alerts: DataFrame, fields: list[str]) -> DataFrame:
    """Any one row per ``alert_id`` (the greatest by the listed fields), chosen by a
    partial aggregate so an id with many rows never gathers them in one task."""
    return (
        alerts.groupBy("alert_id")
        .agg(F.max(F.struct(*fields)).alias("r"))
        .select("alert_id", *[F.col(f"r.{f}").alias(f) for f in fields])
    )


def _row(label: str, value: Column) -> Column:
    return F.concat(F.lit(f"<tr><th align=\"left\">{label}</th><td>"), value, F.lit("</td></tr>"))


def _document(title: str, greeting: Column, intro: str, sections: list[tuple[str, list[Column]]], outro: str) -> Column:
    parts: list[Column] = [
        F.lit(f"<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>{title}</title></head><body>"),
        F.lit("<p>Dear "),
        greeting,
        F.lit(f",</p><p>{intro}</p>"),
    ]
    for heading, rows in sections:
        parts.append(F.lit(f"<h3>{heading}</h3><table>"))
        parts.extend(rows)
        parts.append(F.lit("</table>"))
    parts.append(F.lit(f"<p>{outro}</p></body></html>"))
    return F.concat(*parts)


def _amount_with_currency(amount: Column, currency: Column) -> Column:
    shown = money(amount)
    return F.when(shown.isNull(), F.lit(FALLBACK)).otherwise(
        F.concat(html_escape(shown), F.lit(" "), or_fallback(currency))
    )


def _time_text(ts: Column) -> Column:
    return or_fallback(F.date_format(ts, _TIME_FORMAT))


def _place(city: Column, country: Column) -> Column:
    return F.concat(or_fallback(city), F.lit(", "), or_fallback(country))


def fraud_notifications(fraud: DataFrame) -> DataFrame:
    """``(alert_id, recipient, subject, body_html)`` per fraud alert id."""
    fields = [
        "customer_email", "customer_name", "alert_type", "transaction_id", "risk_level", "card_number", "amount",
        "currency", "merchant_name", "merchant_category", "transaction_city", "transaction_country",
        "transaction_timestamp", "payment_channel", "watchlist_id", "watch_type", "reason_description", "action",
        "watchlist_city", "watchlist_country",
    ]
    a = _one_row_per_alert(fraud, fields)
    c = F.col
    shown_alert_id = or_fallback(
        F.concat_ws("-", F.lit("FRAUD"), c("transaction_id"), mask_card(c("watchlist_id")))
    )
    subject = single_line(
        F.concat(
            F.lit("Security alert: "),
            F.coalesce(c("alert_type"), F.lit("FRAUD_WATCHLIST_MATCH")),
            F.lit(" on transaction "),
            F.coalesce(c("transaction_id"), F.lit(FALLBACK)),
        )
    )
    body = _document(
        "Card security alert",
        or_fallback(c("customer_name"), "customer"),
        "A transaction on your card matched an entry on our fraud watchlist. "
        "Please review the details below and contact us if you do not recognise it.",
        [
            (
                "Transaction",
                [
                    _row("Alert ID", shown_alert_id),
                    _row("Alert type", or_fallback(c("alert_type"))),
                    _row("Risk level", or_fallback(c("risk_level"))),
                    _row("Card", or_fallback(mask_card(c("card_number")))),
                    _row("Amount", _amount_with_currency(c("amount"), c("currency"))),
                    _row("Merchant", or_fallback(c("merchant_name"))),
                    _row("Category", or_fallback(c("merchant_category"))),
                    _row("Location", _place(c("transaction_city"), c("transaction_country"))),
                    _row("Time (UTC)", _time_text(c("transaction_timestamp"))),
                    _row("Channel", or_fallback(c("payment_channel"))),
                ],
            ),
            (
                "Watchlist entry",
                [
                    _row("Watchlist ID", or_fallback(mask_card(c("watchlist_id")))),
                    _row("Watch type", or_fallback(c("watch_type"))),
                    _row("Reason", or_fallback(c("reason_description"))),
                    _row("Recommended action", or_fallback(c("action"))),
                    _row("Reported location", _place(c("watchlist_city"), c("watchlist_country"))),
                ],
            ),
        ],
        "If you made this transaction, no action is needed. Otherwise please call the number on the back of your card.",
    )
    return a.select(
        "alert_id",
        F.col("customer_email").alias("recipient"),
        subject.alias("subject"),
        body.alias("body_html"),
    )


def high_value_notifications(high_value: DataFrame) -> DataFrame:
    """``(alert_id, recipient, subject, body_html)`` per high-value alert id."""
    fields = [
        "customer_email", "customer_name", "transaction_id", "transaction_amount", "transaction_limit", "currency",
        "merchant_name", "city", "country", "transaction_timestamp",
    ]
    a = _one_row_per_alert(high_value, fields)
    c = F.col
    subject = single_line(
        F.concat(F.lit("High-value transaction alert: "), F.coalesce(c("transaction_id"), F.lit(FALLBACK)))
    )
    body = _document(
        "High-value transaction alert",
        or_fallback(c("customer_name"), "customer"),
        "A transaction on your account exceeded the per-transaction limit you have set.",
        [
            (
                "Transaction",
                [
                    _row("Alert ID", or_fallback(c("alert_id"))),
                    _row("Transaction ID", or_fallback(c("transaction_id"))),
                    _row("Amount", _amount_with_currency(c("transaction_amount"), c("currency"))),
                    _row("Your limit", _amount_with_currency(c("transaction_limit"), c("currency"))),
                    _row("Merchant", or_fallback(c("merchant_name"))),
                    _row("Location", _place(c("city"), c("country"))),
                    _row("Time", or_fallback(c("transaction_timestamp"))),
                ],
            )
        ],
        "If you did not make this transaction, please contact us immediately.",
    )
    return a.select(
        "alert_id",
        F.col("customer_email").alias("recipient"),
        subject.alias("subject"),
        body.alias("body_html"),
    )
