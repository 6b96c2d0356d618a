"""Column expressions shared by the operators. All run inside the JVM."""

from cardwatch.functions.clock import processing_time
from cardwatch.functions.parsing import (
    decode_utf8,
    effective_from_time,
    event_time,
    parse_payload,
)
from cardwatch.functions.identity import customer_name, fraud_alert_id, high_value_alert_id
from cardwatch.functions.render import html_escape, mask_card, money, or_fallback
from cardwatch.functions.json_members import json_object_members, rescued_members

__all__ = [
    "processing_time",
    "decode_utf8",
    "effective_from_time",
    "event_time",
    "parse_payload",
    "customer_name",
    "fraud_alert_id",
    "high_value_alert_id",
    "html_escape",
    "mask_card",
    "money",
    "or_fallback",
    "json_object_members",
    "rescued_members",
]
