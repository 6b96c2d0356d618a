"""Named data-quality rules: drop or warn, with pass and fail counts per rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate. ``drop`` rules remove failing rows, ``warn`` rules only count them."""

    name: str
    predicate: str
    action: str = "drop"

    def passes(self) -> Column:
        """True when the predicate holds; a NULL predicate counts as a failure."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# The rules on parsed transactions: the four ids must be present; a
# non-positive or missing amount is only counted.
TRANSACTION_RULES: tuple[Rule, ...] = (
    Rule("valid_transaction_id", "transaction_id IS NOT NULL", "drop"),
    Rule("valid_customer_id", "customer_id IS NOT NULL", "drop"),
    Rule("valid_card_number", "card_number IS NOT NULL", "drop"),
    Rule("valid_merchant_id", "merchant_id IS NOT NULL", "drop"),
    Rule("valid_amount", "amount > 0", "warn"),
)


def drop_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == "drop"]


def passes_all(rules: Sequence[Rule]) -> Column:
    out = F.lit(True)
    for rule in rules:
        out = out & rule.passes()
    return out


def expect_or_drop(df: DataFrame, rules: Sequence[Rule] = TRANSACTION_RULES) -> DataFrame:
    """Keep the rows that pass every drop rule."""
    return df.where(passes_all(drop_rules(rules)))


def failing_rows(df: DataFrame, rules: Sequence[Rule] = TRANSACTION_RULES) -> DataFrame:
    """The rows that fail at least one drop rule, with the failed rule names sorted."""
    checks = drop_rules(rules)
    names = F.array_sort(F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in checks])))
    return df.withColumn("failed_rules", names).where(F.size("failed_rules") > 0)


def expectation_metrics(
    df: DataFrame, rules: Sequence[Rule] = TRANSACTION_RULES, group_by: Sequence[str] = ()
) -> DataFrame:
    """``(rule, action, passed, failed)``, one row per rule (per group), in one aggregation pass.

    Score on the rows before any is dropped. Each rule is a partial ``count_if``
    combined map-side, so the shuffle carries one row per task (and group).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(r.passes()).alias(f"_passed_{i}") for i, r in enumerate(rules)
    ]
    counts = df.groupBy(*group_by).agg(*aggs)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    F.col(f"_passed_{i}").alias("passed"),
                    (F.col("_rows") - F.col(f"_passed_{i}")).alias("failed"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return counts.select(*group_by, per_rule.alias("m")).select(*group_by, "m.*")


def observe_rules(df: DataFrame, name: str, rules: Sequence[Rule] = TRANSACTION_RULES) -> DataFrame:
    """Attach per-rule pass counts as observed metrics (reported per micro-batch on streams)."""
    metrics = [F.count(F.lit(1)).alias("rows")] + [F.count_if(r.passes()).alias(r.name) for r in rules]
    return df.observe(name, *metrics)


def rejection_rates(parsed: DataFrame, grain: str = "1 hour", rules: Sequence[Rule] = TRANSACTION_RULES) -> DataFrame:
    """Per topic partition and broker-time ``grain``: records, records dropped by the
    drop rules, and the dropped share; a producer sending bad records stands out."""
    dropped = ~passes_all(drop_rules(rules))
    bucket = F.window("kafka_timestamp", grain)
    return (
        parsed.groupBy("kafka_partition", bucket.alias("w"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(dropped).alias("rejected"))
        .select(
            "kafka_partition",
            F.col("w.start").alias("hour"),
            "records",
            "rejected",
            (F.col("rejected") / F.col("records")).alias("rejected_share"),
        )
    )
