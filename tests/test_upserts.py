"""Upserted tables fed by streams equal the batch reports over the same rows."""

import datetime as dt
import os
import tempfile

from cardwatch.operators.delivery import alert_delivery_status
from cardwatch.operators.watchlist import watchlist_current, watchlist_entries
from cardwatch.schemas import DELIVERY_LOG_SCHEMA, WATCHLIST_LINE_SCHEMA
from cardwatch.streaming.upserts import (
    delivery_status_table,
    merge_delivery_status,
    upsert_stream,
    watchlist_current_table,
    watchlist_current_updates,
)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _add(spark, folder, rows, schema, n):
    path = os.path.join(folder, f"part-{n}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_700_000_000 + n, 1_700_000_000 + n))


def test_watchlist_current_merges_each_new_file(spark):
    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    src = os.path.join(root, "lines")
    os.makedirs(src)
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)

    def line(i, status):
        return '{"watchlist_id":"card%d","status":"%s","watch_type":"card","effective_from":"01-Mar-2026 00:00:00"}' % (i, status)

    first = [("/l/a.json", 1, t1, line(1, "active")), ("/l/a.json", 2, t1, line(2, "active"))]
    second = [("/l/b.json", 1, t2, line(1, "inactive")), ("/l/b.json", 2, t2, "  ")]
    stream = spark.readStream.schema(WATCHLIST_LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    updates = watchlist_current_updates(watchlist_entries(stream))
    out, ckpt = os.path.join(root, "current"), os.path.join(root, "ckpt")

    _add(spark, src, first, WATCHLIST_LINE_SCHEMA, 1)
    upsert_stream(updates, out, ckpt)
    _add(spark, src, second, WATCHLIST_LINE_SCHEMA, 2)
    upsert_stream(updates, out, ckpt)

    everything = spark.createDataFrame(first + second, WATCHLIST_LINE_SCHEMA)
    assert _rows(watchlist_current_table(spark, out)) == _rows(watchlist_current(watchlist_entries(everything)))
    status = {r.watchlist_id: (r.status, r.entries) for r in watchlist_current_table(spark, out).collect()}
    assert status == {"CARD1": ("INACTIVE", 2), "CARD2": ("ACTIVE", 1)}


def test_delivery_status_merges_new_attempts(spark):
    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    src = os.path.join(root, "log")
    os.makedirs(src)
    t = dt.datetime(2026, 3, 2, 10)
    first = [
        (1, 1, "A1", "HIGH_VALUE_TRANSACTION", "x@example.com", t, False, "421 try later"),
        (2, 1, "A2", "HIGH_VALUE_TRANSACTION", "y@example.com", t, True, None),
    ]
    second = [
        (1, 1, "A1", "HIGH_VALUE_TRANSACTION", "x@example.com", t, False, "421 try later"),  # a copy
        (3, 2, "A1", "HIGH_VALUE_TRANSACTION", "x@example.com", t + dt.timedelta(minutes=15), True, None),
        (4, 0, "A2", "HIGH_VALUE_TRANSACTION", "y@example.com", t - dt.timedelta(days=3), False, "arrived days late"),
    ]
    stream = spark.readStream.schema(DELIVERY_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    out, ckpt = os.path.join(root, "status"), os.path.join(root, "ckpt")
    _add(spark, src, first, DELIVERY_LOG_SCHEMA, 1)
    merge_delivery_status(stream, out, ckpt)
    _add(spark, src, second, DELIVERY_LOG_SCHEMA, 2)
    merge_delivery_status(stream, out, ckpt)

    everything = spark.createDataFrame(first + second, DELIVERY_LOG_SCHEMA)
    assert _rows(delivery_status_table(spark, out)) == _rows(alert_delivery_status(everything))
    a1 = next(r for r in delivery_status_table(spark, out).collect() if r.alert_id == "A1")
    assert a1.attempts == 2 and a1.delivered and a1.last_error is None


def test_batch_merges_equal_full_recomputation(spark, small_tables):
    from pyspark.sql import functions as F

    from cardwatch.operators.delivery import delivery_state, merge_delivery_state, status_from_state
    from cardwatch.operators.watchlist import merge_watchlist_state, watchlist_state
    from cardwatch.plans.layers import Layers

    L = Layers(spark, small_tables)
    entries = L.watchlist_entries
    first, second = entries.where(F.col("line_number") % 2 == 0), entries.where(F.col("line_number") % 2 == 1)
    merged = merge_watchlist_state(watchlist_state(first), watchlist_state(second)).drop("winner")
    assert _rows(merged) == _rows(watchlist_state(entries).drop("winner"))

    log = L.delivery_log
    old, new = log.where(F.col("batch_id") % 2 == 0), log.where(F.col("batch_id") % 2 == 1)
    merged = status_from_state(merge_delivery_state(delivery_state(old), new))
    assert _rows(merged) == _rows(alert_delivery_status(log))


def test_compacted_tables_take_later_merges(spark, small_tables):
    from cardwatch.plans.layers import Layers
    from cardwatch.streaming.upserts import compact, compact_delivery_status, read_deltas

    root, L = tempfile.mkdtemp(prefix="cardwatch-test-"), Layers(spark, small_tables)
    lines, log = L.watchlist_lines.collect(), L.delivery_log.collect()
    src, out, status = (os.path.join(root, name) for name in ("in", "current", "status"))
    for kind in ("lines", "log"):
        os.makedirs(os.path.join(src, kind))
    read = lambda kind, schema: spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(os.path.join(src, kind))
    for n in range(4):
        _add(spark, os.path.join(src, "lines"), lines[n::4], WATCHLIST_LINE_SCHEMA, n)
        _add(spark, os.path.join(src, "log"), log[n::4], DELIVERY_LOG_SCHEMA, n)
        if n % 2 == 0:
            continue
        merged = upsert_stream(watchlist_current_updates(watchlist_entries(read("lines", WATCHLIST_LINE_SCHEMA))), out, f"{out}-ckpt")
        before = _rows(watchlist_current_table(spark, out))
        files, left = compact(spark, out, "watchlist_id", merged)
        assert left == 1 < files and _rows(watchlist_current_table(spark, out)) == before
        attempts = merge_delivery_status(read("log", DELIVERY_LOG_SCHEMA), status, f"{status}-ckpt")
        files, left = compact_delivery_status(spark, status, attempts)
        assert left <= files
    assert _rows(watchlist_current_table(spark, out)) == _rows(watchlist_current(watchlist_entries(L.watchlist_lines)))
    assert _rows(delivery_status_table(spark, status)) == _rows(alert_delivery_status(L.delivery_log))

    # a compaction that was stopped: some rows written, no mark of completion
    read_deltas(spark, out).limit(1).drop("batch_id").write.parquet(f"{out}/through=99")
    os.remove(f"{out}/through=99/_SUCCESS")
    assert _rows(watchlist_current_table(spark, out)) == _rows(watchlist_current(watchlist_entries(L.watchlist_lines)))
