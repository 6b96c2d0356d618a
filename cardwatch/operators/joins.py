"""Broadcasting a join side only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast, in bytes of its values; it takes a few times that in memory.
# Larger sides are shuffle-joined, with adaptive execution splitting hot keys.
MAX_BROADCAST_BYTES = 64 << 20


def shuffled(table: DataFrame) -> DataFrame:
    """Mark a side that grows with the input to be joined by a shuffle.

    Spark guesses what a stored table takes from its compressed files, and takes no account of
    the rows an ``explode`` adds. By such a guess it would gather a large table in the driver to broadcast it.
    """
    return table.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """``df`` marked for broadcast when its values take at most :data:`MAX_BROADCAST_BYTES`, else ``None``.

    The size is summed by a Spark job over the small side only, so the broadcast
    rests on a proven bound, not on an estimate, however long its texts are.
    """
    if df.isStreaming:
        return None
    size = F.lit(16)
    for name in df.columns:
        size += F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) + 8
    total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= MAX_BROADCAST_BYTES else None


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``large`` to ``small``, broadcasting ``small`` only when its measured size allows."""
    side = broadcast_if_small(small)
    return large.join(side if side is not None else small, on, how)
