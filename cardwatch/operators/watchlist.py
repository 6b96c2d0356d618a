"""Watchlist state and schema drift."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.json_members import fractions_marked, json_object_members
from cardwatch.operators.bronze import watchlist_records
from cardwatch.operators.silver import normalise_watchlist
from cardwatch.schemas import WATCHLIST_FIELDS
from cardwatch.session import ship_package

_STATE = ["watch_type", "status", "risk_level", "action", "effective_from", "source_file"]


def watchlist_entries(lines: DataFrame) -> DataFrame:
    """Normalised watchlist rows that keep ``source_file``, ``line_number`` and ``arrived_at``."""
    return normalise_watchlist(watchlist_records(lines))


def watchlist_current(entries: DataFrame) -> DataFrame:
    """The current state per upper-cased ``watchlist_id``.

    The line from the latest-arriving file wins, then the greatest file name,
    then the greatest line number; ``entries`` counts every line of the id.
    A max over an ordering struct: associative, so it also merges a new
    file's aggregate into the stored state (see :func:`merge_watchlist_state`).
    """
    return watchlist_state(entries).select("watchlist_id", *_STATE, "entries")


def watchlist_state(entries: DataFrame) -> DataFrame:
    """Mergeable state per id: the winning line's ordering key and values, and the line count."""
    order = F.struct("arrived_at", "source_file", "line_number", *[F.col(c).alias(f"v_{c}") for c in _STATE])
    return (
        entries.where(F.col("watchlist_id").isNotNull())
        .groupBy("watchlist_id")
        .agg(F.max(order).alias("winner"), F.count(F.lit(1)).alias("entries"))
        .select("watchlist_id", *[F.col(f"winner.v_{c}").alias(c) for c in _STATE], "entries", "winner")
    )


def merge_watchlist_state(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: combine stored state with the state of new lines, keyed by ``watchlist_id``."""
    both = stored.select("watchlist_id", "winner", "entries").unionByName(
        incoming.select("watchlist_id", "winner", "entries")
    )
    return (
        both.groupBy("watchlist_id")
        .agg(F.max("winner").alias("winner"), F.sum("entries").alias("entries"))
        .select("watchlist_id", *[F.col(f"winner.v_{c}").alias(c) for c in _STATE], "entries", "winner")
    )


def watchlist_rescued_fields(lines: DataFrame) -> DataFrame:
    """One row per top-level member of a JSON-object line whose key is not a declared
    field (case-sensitive, so ``Status`` is listed), with its value as JSON text."""
    members = json_object_members(F.col("line"))
    return (
        lines.select("source_file", "line_number", F.explode(members).alias("field_name", "value"))
        .where(~F.col("field_name").isin(WATCHLIST_FIELDS))
        .select("source_file", "line_number", "field_name", F.to_json("value").alias("field_value"))
    )


_DECIMAL = re.compile(r"DECIMAL\((\d+),(\d+)\)")


_MEMBER = re.compile(r"(?:`((?:[^`]|``)*)`|([^`:<>, ]+)): ")


def _split_members(body: str) -> list[tuple[str, str]]:
    """Split ``a: T, `b c`: OBJECT<...>`` into (name, type) pairs; names with other characters stand in backticks."""
    out, at = [], 0
    while name := _MEMBER.match(body, at):
        start = at = name.end()
        depth = 0
        while at < len(body) and (depth or body[at] != ","):
            if body[at] == "`":  # a quoted name may hold any character
                at = _MEMBER.match(body, at).end()
                continue
            depth += (body[at] in "<(") - (body[at] in ">)")
            at += 1
        quoted, plain = name.groups()
        out.append((plain if quoted is None else quoted.replace("``", "`"), body[start:at]))
        at += len(", ")
    return out


def json_type_name(variant_type: str | None) -> str:
    """Name a JSON field's merged type the way a schema-inferring JSON reader does.

    Booleans give ``boolean``; integers ``bigint``; numbers with a fraction
    ``double``; objects ``struct<a:T,b:U>`` with members sorted and typed by
    the same rules; everything else (strings, arrays, mixed kinds, all-null)
    ``string``. The input is the type text of ``schema_of_variant_agg``.
    """
    t = (variant_type or "").strip()
    if t == "BOOLEAN":
        return "boolean"
    if t in ("TINYINT", "SMALLINT", "INT", "BIGINT"):
        return "bigint"
    if t in ("FLOAT", "DOUBLE"):
        return "double"
    m = _DECIMAL.fullmatch(t)
    if m:
        precision, scale = int(m.group(1)), int(m.group(2))
        # Integers wider than a long parse as DECIMAL(p,0); fractions keep a scale.
        return "bigint" if scale == 0 and precision >= 19 else "double"
    if t.startswith("OBJECT<") and t.endswith(">"):
        members = sorted(_split_members(t[len("OBJECT<") : -1]))
        return "struct<" + ",".join(f"{n}:{json_type_name(v)}" for n, v in members) + ">"
    return "string"


def _json_type_names(types: pd.Series) -> pd.Series:
    return types.map(json_type_name)


def watchlist_schema_inference(lines: DataFrame) -> DataFrame:
    """One row per top-level key of the JSON-object lines with its inferred type.

    Values are merged per key by ``schema_of_variant_agg`` (a partial
    aggregate, combined map-side); only the per-key type text, one row per
    distinct key, goes through the small naming helper.
    """
    ship_package(lines.sparkSession)
    members = json_object_members(fractions_marked(F.col("line")))
    return (
        lines.select(F.explode(members).alias("field_name", "value"))
        .groupBy("field_name")
        .agg(F.schema_of_variant_agg("value").alias("variant_type"))
        .select("field_name", F.pandas_udf(_json_type_names, "string")("variant_type").alias("field_type"))
    )


def watchlist_entry_timing(entries: DataFrame) -> DataFrame:
    """Per file: entries effective before or after their line arrived, and by how many seconds."""
    ahead = (F.unix_micros("effective_from") - F.unix_micros("arrived_at")) / 1e6
    back, future = F.when(ahead < 0, -ahead), F.when(ahead > 0, ahead)
    return entries.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("entries"),
        F.count(back).alias("back_dated"),
        F.count(future).alias("future_dated"),
        F.count_if(F.col("effective_from").isNull()).alias("undated"),
        F.avg(back).alias("mean_back_dated_seconds"),
        F.max(back).alias("max_back_dated_seconds"),
        F.avg(future).alias("mean_future_dated_seconds"),
        F.max(future).alias("max_future_dated_seconds"),
    )
