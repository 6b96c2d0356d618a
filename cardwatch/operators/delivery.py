"""Sending alert messages from the executors, and the delivery log built from it.

Messages are sent by ``mapInPandas``: each partition opens one transport
connection, sends its messages one by one, and reports one result row per
message. A refused or failed message is recorded and never stops the others.
The delivery log is the single record of what was sent: alerts logged as sent
are skipped, so replaying a batch sends nothing twice that succeeded (delivery
stays at-least-once if a task is retried after sending).
"""

from __future__ import annotations

import hashlib
import smtplib
import ssl
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from email.message import EmailMessage

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.schemas import FRAUD_ALERT_TYPE, HIGH_VALUE_ALERT_TYPE
from cardwatch.session import ship_package

class TransportError(Exception):
    """The transport refused or failed to send one message."""


class Transport:
    """One connection to a mail service, opened once per partition."""

    def open(self) -> None:
        """Connect."""

    def send(self, message: dict) -> None:
        """Send one message; raise :class:`TransportError` when it is not accepted."""
        raise NotImplementedError

    def close(self) -> None:
        """Disconnect."""


def message_id(alert_id: str, domain: str) -> str:
    """A Message-ID derived from the alert id, so a resent alert is recognisable downstream."""
    return f"<{hashlib.sha256(alert_id.encode('utf-8')).hexdigest()[:32]}@{domain}>"


@dataclass
class SmtpTransport(Transport):
    """SMTP over TLS. The caller passes the credentials; nothing is stored in code.

    Only configuration is pickled to the executors; the connection is opened
    there, once per partition.
    """

    host: str
    port: int
    sender: str
    username: str | None = None
    password: str | None = None
    starttls: bool = True
    timeout: float = 30.0

    def open(self) -> None:
        self._smtp = smtplib.SMTP(self.host, self.port, timeout=self.timeout)
        if self.starttls:
            self._smtp.starttls(context=ssl.create_default_context())
        if self.username:
            self._smtp.login(self.username, self.password or "")

    def send(self, message: dict) -> None:
        recipient = (message.get("recipient") or "").strip()
        if not recipient:
            raise TransportError("no recipient address")
        mail = EmailMessage()
        mail["From"] = self.sender
        mail["To"] = recipient
        mail["Subject"] = message["subject"]
        mail["Message-ID"] = message_id(message["alert_id"], self.sender.rpartition("@")[2] or "localhost")
        mail.set_content("This message is best viewed in an HTML-capable mail reader.")
        mail.add_alternative(message["body_html"], subtype="html")
        try:
            self._smtp.send_message(mail)
        except smtplib.SMTPException as exc:
            raise TransportError(str(exc) or type(exc).__name__) from exc

    def close(self) -> None:
        smtp = getattr(self, "_smtp", None)
        if smtp is not None:
            try:
                smtp.quit()
            except smtplib.SMTPException:
                smtp.close()


class SuppressionListTransport(Transport):
    """A stand-in mail service that refuses what a real one would bounce.

    It refuses a NULL or blank recipient and any message flagged with a
    ``suppressed`` reason (attached beforehand by :func:`flag_suppressed`),
    and accepts every other message without sending anything.
    """

    def send(self, message: dict) -> None:
        recipient = message.get("recipient")
        if recipient is None or not str(recipient).strip():
            raise TransportError("refused: no recipient address")
        reason = message.get("suppressed")
        if reason is not None and not (isinstance(reason, float) and pd.isna(reason)):
            raise TransportError(f"refused: recipient is suppressed ({reason})")


def normalised_address(address: Column) -> Column:
    return F.lower(F.trim(address))


def flag_suppressed(messages: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Attach the suppression reason of each message's recipient (trimmed, lower-cased match).

    The suppression list is reduced to one row per address before the join,
    so the join adds no rows.
    """
    reasons = (
        suppressed.where(F.col("email").isNotNull())
        .groupBy(normalised_address(F.col("email")).alias("_address"))
        .agg(F.min("reason").alias("suppressed"))
    )
    return messages.withColumn("_address", normalised_address(F.col("recipient"))).join(
        reasons, "_address", "left"
    ).drop("_address")


def _send_partitions(transport_factory: Callable[[], Transport], carried: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        opened = False
        open_error = None
        try:
            transport.open()
            opened = True
        except Exception as exc:  # a connection failure fails every message of the partition
            open_error = f"connection failed: {exc}"
        try:
            for batch in batches:
                sent, errors = [], []
                for message in batch.to_dict("records"):
                    if not opened:
                        sent.append(False)
                        errors.append(open_error)
                        continue
                    try:
                        transport.send(message)
                        sent.append(True)
                        errors.append(None)
                    except Exception as exc:
                        sent.append(False)
                        errors.append(str(exc) or type(exc).__name__)
                yield batch[carried].assign(sent=sent, error=errors)
        finally:
            if opened:
                transport.close()

    return run


def send_messages(messages: DataFrame, transport_factory: Callable[[], Transport]) -> DataFrame:
    """``(alert_id, recipient, sent, error)`` per message, sent from the executors, and its ``alert_type`` if it has one.

    Evaluate the result once (write it to the delivery log): every evaluation
    sends again.
    """
    ship_package(messages.sparkSession)
    carried = ["alert_id", "recipient", *(["alert_type"] if "alert_type" in messages.columns else [])]
    schema = ", ".join([*(f"{name} string" for name in carried), "sent boolean", "error string"])
    return messages.mapInPandas(_send_partitions(transport_factory, carried), schema)


def delivered_alert_ids(log: DataFrame) -> DataFrame:
    return log.where(F.col("sent")).select("alert_id").distinct()


def undelivered(messages: DataFrame, log: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Messages whose alert is not logged as sent; with ``batch_id``, also not yet
    attempted in that batch, so a replayed batch makes at most one attempt per alert."""
    skip = delivered_alert_ids(log)
    if batch_id is not None:
        skip = skip.unionByName(log.where(F.col("batch_id") == batch_id).select("alert_id")).distinct()
    return messages.join(skip, "alert_id", "left_anti")


def notification_delivery(
    messages: DataFrame, log: DataFrame, transport_factory: Callable[[], Transport], suppressed: DataFrame | None = None
) -> DataFrame:
    """Send every message whose alert is not yet delivered; one result row per alert."""
    pending = undelivered(messages.dropDuplicates(["alert_id"]), log)
    if suppressed is not None:
        pending = flag_suppressed(pending, suppressed)
    return send_messages(pending, transport_factory)


def attempt_rows(results: DataFrame, batch_id: int, alert_types: DataFrame | None = None, now: Column | None = None) -> DataFrame:
    """Delivery-log rows for one batch's results; ``attempt_id`` is derived from
    (batch, alert), so a retried write of the same attempt is a copy, not a new attempt.

    Messages sent with their ``alert_type`` need no ``alert_types``. Prefer that: a join behind the
    sending can repeat it if an executor is lost."""
    clock = F.current_timestamp() if now is None else now
    typed = results if alert_types is None else results.join(alert_types, "alert_id", "left")
    return typed.select(
        F.abs(F.xxhash64(F.lit(batch_id), F.col("alert_id"))).alias("attempt_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "alert_id",
        "alert_type",
        "recipient",
        clock.alias("attempted_at"),
        "sent",
        "error",
    )


def unique_attempts(log: DataFrame) -> DataFrame:
    """One row per ``attempt_id``: rows sharing one are copies of the same attempt."""
    return log.dropDuplicates(["attempt_id"])


def delivery_summary(log: DataFrame) -> DataFrame:
    """Per batch: alerts attempted, attempts, and how many were sent or failed."""
    return (
        unique_attempts(log)
        .groupBy("batch_id")
        .agg(
            F.count_distinct("alert_id").alias("alerts"),
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("sent")).alias("sent"),
            F.count_if(~F.col("sent")).alias("failed"),
        )
    )


def pending_notifications(alerts: DataFrame, log: DataFrame) -> DataFrame:
    """Alert ids still awaiting a successful delivery, with their failed attempts so far.

    ``alerts`` has ``alert_id``, ``alert_type`` and ``customer_email`` rows of
    both alert outputs.
    """
    per_alert = alerts.groupBy("alert_id").agg(
        F.max("alert_type").alias("alert_type"), F.max("customer_email").alias("recipient")
    )
    failures = (
        unique_attempts(log).where(~F.col("sent")).groupBy("alert_id").agg(F.count(F.lit(1)).alias("failed_attempts"))
    )
    return (
        per_alert.join(delivered_alert_ids(log), "alert_id", "left_anti")
        .join(failures, "alert_id", "left")
        .select(
            "alert_id",
            "alert_type",
            "recipient",
            F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
        )
    )


def delivery_report(alerts: DataFrame, log: DataFrame, batch_id: int) -> DataFrame:
    """What delivery run ``batch_id`` did with the alert ids in ``alerts (alert_id, alert_type)``, per alert type.

    ``already_delivered`` ids were sent in an earlier run; the others were attempted in this one,
    for the first time or again, and ``sent`` or ``failed``.
    """
    now, sent = F.col("batch_id") == batch_id, F.col("sent")
    per_alert = log.groupBy("alert_id").agg(
        F.max(~now).alias("tried_before"), F.max(~now & sent).alias("delivered_before"), F.max(now).alias("tried"), F.max(now & sent).alias("sent_now")
    )
    ids = alerts.groupBy("alert_id").agg(F.max("alert_type").alias("alert_type")).join(per_alert, "alert_id", "left")
    counts = {
        "alerts": F.lit(True),
        "already_delivered": F.col("delivered_before"),
        "first_attempts": F.col("tried") & ~F.col("tried_before"),
        "retries": F.col("tried") & F.col("tried_before"),
        "sent": F.col("sent_now"),
        "failed": F.col("tried") & ~F.col("sent_now"),
    }
    found = ids.groupBy("alert_type").agg(*(F.count_if(counted).alias(name) for name, counted in counts.items()))
    types = alerts.sparkSession.createDataFrame([(HIGH_VALUE_ALERT_TYPE,), (FRAUD_ALERT_TYPE,)], "alert_type string")
    return types.join(found, "alert_type", "left").fillna(0)


def delivery_state(log: DataFrame, already_unique: bool = False) -> DataFrame:
    """Mergeable per-alert state of the attempts in ``log`` (see :func:`merge_delivery_state`)."""
    latest = F.struct("attempted_at", "attempt_id", "error", "sent")
    attempts = log if already_unique else unique_attempts(log)
    return (
        attempts.groupBy("alert_id")
        .agg(
            F.max("alert_type").alias("alert_type"),
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.col("sent").cast("int")).cast("boolean").alias("delivered"),
            F.min(F.when(F.col("sent"), F.col("attempted_at"))).alias("first_sent_at"),
            F.max(latest).alias("latest"),
        )
    )


def status_from_state(state: DataFrame) -> DataFrame:
    """Status rows from per-alert state."""
    return _status(state)


def _status(state: DataFrame) -> DataFrame:
    return state.select(
        "alert_id",
        "alert_type",
        "attempts",
        "delivered",
        "first_sent_at",
        F.col("latest.attempted_at").alias("last_attempt_at"),
        F.when(~F.col("latest.sent"), F.col("latest.error")).alias("last_error"),
    )


def alert_delivery_status(log: DataFrame) -> DataFrame:
    """One delivery status row per alert id from the attempt log."""
    return _status(delivery_state(log))


def merge_delivery_state(stored: DataFrame, new_attempts: DataFrame) -> DataFrame:
    """Upsert new attempts (attempt ids not in ``stored``) into the stored state, keyed by alert id."""
    both = stored.unionByName(delivery_state(new_attempts))
    return both.groupBy("alert_id").agg(
        F.max("alert_type").alias("alert_type"),
        F.sum("attempts").alias("attempts"),
        F.max(F.col("delivered").cast("int")).cast("boolean").alias("delivered"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("latest").alias("latest"),
    )


__all__ = [
    "SmtpTransport",
    "SuppressionListTransport",
    "Transport",
    "TransportError",
    "alert_delivery_status",
    "attempt_rows",
    "delivery_report",
    "delivery_state",
    "delivery_summary",
    "flag_suppressed",
    "merge_delivery_state",
    "notification_delivery",
    "pending_notifications",
    "send_messages",
    "status_from_state",
    "undelivered",
]


def notification_latency(alerts: DataFrame, log: DataFrame) -> DataFrame:
    """Seconds from a transaction to its first successful message, per alert type.

    Percentiles are exact and always an occurring value: latencies are counted per
    minute, running totals over minutes and within each minute give their ranks,
    and so no alert type is ever sorted in one task.
    """
    happened = alerts.where(F.col("event_time").isNotNull()).groupBy("alert_id").agg(F.max("alert_type").alias("alert_type"), F.min("event_time").alias("happened_at"))
    sent = log.where("sent").groupBy("alert_id").agg(F.min("attempted_at").alias("sent_at"))
    micros = F.unix_micros("sent_at") - F.unix_micros("happened_at")
    waits = happened.join(sent, "alert_id").select("alert_type", micros.alias("micros"), F.floor(micros / 60_000_000).alias("minute"))
    counts = waits.groupBy("alert_type", "minute", "micros").agg(F.count(F.lit(1)).alias("n"))
    minutes = counts.groupBy("alert_type", "minute").agg(F.sum("n").alias("n"))
    by_type = Window.partitionBy("alert_type")
    before = minutes.select("alert_type", "minute", (F.sum("n").over(by_type.orderBy("minute")) - F.col("n")).alias("before"), F.sum("n").over(by_type).alias("total"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("alert_type", "minute").orderBy("micros"))
    ranked = counts.join(before, ["alert_type", "minute"]).withColumn("rank", rank)

    def reached(percent: int) -> Column:
        return F.min(F.when(100 * F.col("rank") >= percent * F.col("total"), F.col("micros"))) / 1e6

    return ranked.groupBy("alert_type").agg(
        F.sum("n").alias("delivered_alerts"),
        reached(50).alias("median_seconds"),
        reached(95).alias("p95_seconds"),
        (F.max("micros") / 1e6).alias("max_seconds"),
    )
