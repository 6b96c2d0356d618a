"""Run a job on Spark and its DuckDB SQL over the same tables, and compare."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

# Processing-time columns differ between any two runs; they are not compared.
# Columns holding JSON text are compared as JSON values, not as text.
JSON_COLUMNS = {"_rescued_data", "field_value"}
PROCESSING_TIME = {"ingestion_timestamp", "bronze_ingestion_timestamp", "silver_ingestion_timestamp", "alert_timestamp"}
TABLES = ["card_envelopes", "cardholders", "watchlist_lines", "delivery_log", "suppressed_recipients"]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 4) if abs(value) < 1e12 else float(f"{value:.10g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def duckdb_rows(tables_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, tables_dir: str, query: str) -> tuple[bool, str]:
    """True when the Spark result and the SQL result hold the same rows (as multisets)."""
    spark_cols = df.columns
    spark_rows = df.collect()
    sql_cols, sql_rows = duckdb_rows(tables_dir, query)
    if [c.lower() for c in spark_cols] != [c.lower() for c in sql_cols]:
        return False, f"columns differ: {spark_cols} vs {sql_cols}"
    keep = [i for i, c in enumerate(spark_cols) if c not in PROCESSING_TIME]
    as_json = {i for i, c in enumerate(spark_cols) if c in JSON_COLUMNS}

    def value(row, i):
        v = row[i]
        if i in as_json and v is not None:
            return json.dumps(json.loads(v), sort_keys=True)
        return _norm(v)

    a = Counter(tuple(value(r, i) for i in keep) for r in spark_rows)
    b = Counter(tuple(value(r, i) for i in keep) for r in sql_rows)
    if a == b:
        return True, f"{len(spark_rows)} rows match"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (
        f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows; "
        f"{sum((a - b).values())} only in spark e.g. {only_spark}; {sum((b - a).values())} only in sql e.g. {only_sql}"
    )
