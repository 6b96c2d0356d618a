"""The cardholder dimension: the current version per customer and duplicate checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VERSION_ORDER = [
    "updated_at", "risk_score", "transaction_limit", "email", "first_name", "last_name", "customer_segment", "country",
]


def current_cardholders(cardholders: DataFrame) -> DataFrame:
    """One row per ``customer_id``: the latest ``updated_at`` wins, then the greater
    ``risk_score``, ``transaction_limit``, e-mail, names, segment and country. NULL
    ranks below every value. The order in which versions arrive does not matter, so
    the same aggregation keeps a stored table current.

    A max over a struct whose leading fields are the ordering keys: a hash
    aggregate with a map-side partial step, so a customer with very many
    versions never gathers them in one task.
    """
    rest = [c for c in cardholders.columns if c not in _VERSION_ORDER and c != "customer_id"]
    winner = F.max(F.struct(*[F.col(c) for c in _VERSION_ORDER + rest])).alias("v")
    return (
        cardholders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(winner)
        .select("customer_id", *[F.col(f"v.{c}").alias(c) for c in rest + _VERSION_ORDER])
        .select(*cardholders.columns)
    )


def known_customer_ids(cardholders: DataFrame) -> DataFrame:
    """Distinct customer ids present in the cardholder snapshot."""
    return cardholders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def duplicate_cardholders(cardholders: DataFrame) -> DataFrame:
    """Customer ids with two or more snapshot rows, with their distinct versions and
    whether their non-NULL limits disagree."""
    every_column = F.struct(*[F.col(c) for c in cardholders.columns])
    return (
        cardholders.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(every_column).alias("versions"),
            (F.count_distinct("transaction_limit") > 1).alias("limit_conflict"),
        )
        .where(F.col("row_count") >= 2)
    )
