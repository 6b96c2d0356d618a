"""Processing-time stamps behind an injectable clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def processing_time(now: Column | None = None) -> Column:
    """The current timestamp, or ``now`` when given (to make processing-time columns reproducible)."""
    return F.current_timestamp() if now is None else now
