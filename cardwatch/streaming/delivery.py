"""Alert delivery: each micro-batch of new alerts is sent once, failures again in the next run.

Messages are rendered one per alert id. Alerts that the delivery log records as
sent, or as attempted in the same batch, are skipped, so a replayed batch makes
no second attempt. The rest is sent from the executors, and one log row is
appended per attempt. The log write is the only action on the sent results, so
each message is sent once per batch run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import delivery as D
from cardwatch.operators.alerts import one_address_per_alert
from cardwatch.operators.notify import fraud_notifications, high_value_notifications
from cardwatch.schemas import DELIVERY_LOG_SCHEMA
from cardwatch.session import has_data_files
from cardwatch.streaming.pipeline import StreamingPipeline
from cardwatch.streaming.runs import StreamRun, run_batches

ATTEMPTS = "delivery_attempts"  # the pipeline's own delivery log
MESSAGES = {"high_value_alerts": high_value_notifications, "fraud_card_alerts": fraud_notifications}


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    if has_data_files(spark, log_path):
        return spark.read.schema(DELIVERY_LOG_SCHEMA).parquet(log_path)
    return spark.createDataFrame([], DELIVERY_LOG_SCHEMA)


def deliver_messages(
    messages: DataFrame,
    log: DataFrame,
    log_path: str,
    batch_id: int,
    transport_factory: Callable[[], D.Transport],
    suppressed: DataFrame | None = None,
) -> None:
    """Send ``messages`` (with their ``alert_type``) that ``log`` has neither as sent nor as attempted in this batch, and append the attempts to ``log_path``."""
    pending = D.undelivered(messages, log, batch_id)
    if suppressed is not None:
        pending = D.flag_suppressed(pending, suppressed)
    D.attempt_rows(D.send_messages(pending, transport_factory), batch_id).write.mode("append").parquet(log_path)


def _typed(messages: DataFrame, alerts: DataFrame) -> DataFrame:
    return messages.join(alerts.groupBy("alert_id").agg(F.max("alert_type").alias("alert_type")), "alert_id")


def delivery_handler(
    render: Callable[[DataFrame], DataFrame],
    log_path: str,
    transport_factory: Callable[[], D.Transport],
    suppressed: DataFrame | None = None,
):
    """A ``foreachBatch`` function that delivers the alerts of one micro-batch."""

    def handle(alerts: DataFrame, batch_id: int) -> None:
        log = read_log(alerts.sparkSession, log_path)
        deliver_messages(_typed(render(alerts), alerts), log, log_path, batch_id, transport_factory, suppressed)

    return handle


def deliver_stream(
    alerts: DataFrame,
    render: Callable[[DataFrame], DataFrame],
    log_path: str,
    checkpoint: str,
    transport_factory: Callable[[], D.Transport],
    suppressed: DataFrame | None = None,
) -> StreamRun:
    """Deliver every alert not yet processed by ``checkpoint``, then stop."""
    return run_batches(alerts, delivery_handler(render, log_path, transport_factory, suppressed), checkpoint)


def refresh_and_deliver(
    pipeline: StreamingPipeline,
    history: Callable[[], DataFrame],
    transport_factory: Callable[[], D.Transport],
    suppressed: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """One triggered update of every layer, through to the customers' mail boxes; returns :func:`D.delivery_report`.

    Both alert tables feed their e-mail sinks as streams, so an update sends each new alert
    once. Alerts that failed in an earlier update are then tried again from the stored tables.
    ``history`` has the attempts made before this pipeline; its own are appended
    to the table ``delivery_attempts``. All attempts of an update share one batch
    id, the next after those logged. An update stopped midway goes on where it stopped: what is logged as sent stays so.
    """
    spark, lake = pipeline.spark, pipeline.lake
    pipeline.run_once()
    path, build = lake.table_path(ATTEMPTS), pipeline.queries()

    def log() -> DataFrame:
        return history().select(*DELIVERY_LOG_SCHEMA.names).union(read_log(spark, path))

    batch_id = (log().agg(F.max("batch_id")).first()[0] or 0) + 1

    def deliver(alerts: DataFrame, render: Callable[[DataFrame], DataFrame]) -> None:
        alerts = one_address_per_alert(alerts)
        deliver_messages(_typed(render(alerts), alerts), log(), path, batch_id, transport_factory, suppressed and suppressed())

    feeds = []
    for table, render in MESSAGES.items():
        schema = build[table]().schema
        run_batches(lake.stream(table, schema), lambda alerts, _, render=render: deliver(alerts, render), lake.checkpoint_path(f"{table}_delivery"))
        stored = lake.read(table, schema)
        failed = log().where(F.col("batch_id") < batch_id).select("alert_id").distinct()
        deliver(stored.join(failed, "alert_id", "left_semi"), render)
        feeds.append(stored.select("alert_id", "alert_type"))
    return D.delivery_report(feeds[0].union(feeds[1]), log(), batch_id)
