"""The transaction topic: a live Kafka subscription or a replay of captured records."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.schemas import ENVELOPE_SCHEMA

_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


def _jaas_quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def kafka_options(settings: str | Mapping[str, Any]) -> dict[str, str]:
    """Reader options for a SASL_SSL / PLAIN subscription that starts at the earliest offset.

    ``settings`` is a JSON document (or its parsed mapping) with
    ``bootstrap_servers``, ``api_key``, ``api_secret`` and ``topic``. The caller
    supplies the credentials; nothing here stores or defaults them.
    """
    doc = json.loads(settings) if isinstance(settings, str) else dict(settings)
    missing = [k for k in ("bootstrap_servers", "api_key", "api_secret", "topic") if not doc.get(k)]
    if missing:
        raise ValueError(f"Kafka settings lack: {', '.join(missing)}")
    jaas = f"{_LOGIN_MODULE} required username={_jaas_quote(doc['api_key'])} password={_jaas_quote(doc['api_secret'])};"
    options = {
        "kafka.bootstrap.servers": str(doc["bootstrap_servers"]),
        "subscribe": str(doc["topic"]),
        "startingOffsets": "earliest",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": jaas,
    }
    if doc.get("max_offsets_per_trigger"):
        options["maxOffsetsPerTrigger"] = str(doc["max_offsets_per_trigger"])
    return options


def subscribe(spark: SparkSession, settings: str | Mapping[str, Any]) -> DataFrame:
    """Streaming DataFrame of the topic's records (needs Spark's Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(settings)).load()


def replay_topic(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Captured Kafka records in the Kafka source's shape, from the earliest offset.

    Works on a batch table or on a stream of the capture's files; when a topic
    is named, only its records are kept.
    """
    out = records.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE_SCHEMA.fields])
    if topic is not None:
        out = out.where(F.col("topic") == topic)
    return out
