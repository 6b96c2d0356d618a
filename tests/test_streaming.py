"""Scripted streams: files added between triggered runs on the same checkpoint."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch.operators.alerts import fraud_card_alerts
from cardwatch.operators.windows import stream_window_counts
from cardwatch.plans import jobs
from cardwatch.sources.kafka import kafka_options
from cardwatch.sources.tables import TableFolder
from cardwatch.schemas import ENVELOPE_SCHEMA, WATCHLIST_LINE_SCHEMA
from cardwatch.streaming.pipeline import TABLES, StreamingPipeline
from cardwatch.streaming.runs import run_available, stateful_streams
from helpers import cardholder_rows

D = dt.datetime(2026, 3, 2)


def at(h, m, s=0):
    return D.replace(hour=h, minute=m, second=s)


def add_file(spark, folder, rows, schema, n):
    path = os.path.join(folder, f"batch-{n}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_700_000_000 + n, 1_700_000_000 + n))


def test_tumbling_window_counts_late_rows_until_closed(spark):
    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    stream = spark.readStream.schema("event_time timestamp").option("recursiveFileLookup", "true").parquet(src)
    counts = stream_window_counts(stream)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")

    add_file(spark, src, [(at(10, 0, 10),), (at(10, 0, 50),), (at(10, 1),), (None,), (at(10, 6),)], "event_time timestamp", 1)
    first = run_available(counts, out, ckpt)
    got = {r.window_start: r.transaction_count for r in spark.read.parquet(out).collect()}
    assert got == {at(10, 0): 2}
    assert first.late_rows_dropped == 0

    # 10:00:30 belongs to a closed window; 10:01:30 to an open one
    add_file(spark, src, [(at(10, 0, 30),), (at(10, 1, 30),), (at(10, 20),)], "event_time timestamp", 2)
    second = run_available(counts, out, ckpt)
    got = {r.window_start: r.transaction_count for r in spark.read.parquet(out).collect()}
    assert got == {at(10, 0): 2, at(10, 1): 2, at(10, 6): 1}
    assert second.late_rows_dropped == 1


def test_state_partitions_follow_the_cores_and_not_the_shuffles(spark, small_tables):
    from cardwatch.streaming.late_data import late_data_windows

    root, key = tempfile.mkdtemp(prefix="cardwatch-test-"), "spark.sql.shuffle.partitions"
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get(key)
    spark.conf.set(key, str(cores + 5))
    try:
        late_data_windows(TableFolder(spark, small_tables).stream("card_envelopes", ENVELOPE_SCHEMA), root)
        assert spark.conf.get(key) == str(cores + 5)
    finally:
        spark.conf.set(key, before)
    state = os.path.join(root, "checkpoints", "windows", "state", "0")
    assert len([name for name in os.listdir(state) if name.isdigit()]) == cores


def test_watchlist_join_matches_across_batches_in_either_order(spark):
    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    tx_dir, wl_dir = os.path.join(root, "tx"), os.path.join(root, "wl")
    os.makedirs(tx_dir)
    os.makedirs(wl_dir)
    tx_schema = ("transaction_id string, customer_id string, card_number string, merchant_id string, "
                 "transaction_timestamp string, kafka_offset bigint")
    wl_schema = "watchlist_id string, status string, effective_from timestamp, source_file string"
    tx = spark.readStream.schema(tx_schema).option("recursiveFileLookup", "true").parquet(tx_dir)
    for c in ("merchant_name", "merchant_category", "currency", "transaction_type", "payment_channel",
              "device_id", "city", "country", "status"):
        tx = tx.withColumn(c, F.lit(None).cast("string"))
    tx = tx.withColumn("amount", F.lit(1.0)).withColumn("is_international", F.lit(False))
    wl = spark.readStream.schema(wl_schema).option("recursiveFileLookup", "true").parquet(wl_dir)
    for c in ("watch_type", "risk_level", "action", "reason_code", "reason_description", "reported_by", "country", "city"):
        wl = wl.withColumn(c, F.lit(None).cast("string"))
    customers = cardholder_rows(spark, [{"customer_id": "C1", "email": "c1@example.com", "updated_at": D}])
    alerts = fraud_card_alerts(tx, wl, customers).select("transaction_id", "watchlist_id")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")

    def t(card, time, n):
        return (f"T{n}", "C1", card, "M", None if time is None else time.isoformat() + "Z", n)

    add_file(spark, tx_dir, [t("A", at(10, 0), 1), t("B", at(10, 1), 2), t("Z", at(12, 0), 3)], tx_schema, 1)
    add_file(spark, wl_dir, [("A", "ACTIVE", at(11, 0), "f1")], wl_schema, 1)
    run_available(alerts, out, ckpt)
    assert sorted(r.transaction_id for r in spark.read.parquet(out).collect()) == ["T1"]

    # the watchlist entry for B arrives after its transaction; a NULL-time transaction still matches
    add_file(spark, tx_dir, [t("A", at(10, 30), 4), t("A", None, 5)], tx_schema, 2)
    add_file(spark, wl_dir, [("B", "ACTIVE", at(11, 30), "f2")], wl_schema, 2)
    run_available(alerts, out, ckpt)
    assert sorted(r.transaction_id for r in spark.read.parquet(out).collect()) == ["T1", "T2", "T4", "T5"]


def test_pipeline_run_matches_batch_and_rerun_adds_nothing(spark, small_tables):
    tables = TableFolder(spark, small_tables)
    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    pipeline = StreamingPipeline(
        spark,
        root,
        envelopes=lambda: tables.stream("card_envelopes", ENVELOPE_SCHEMA),
        watchlist_lines=lambda: tables.stream("watchlist_lines", WATCHLIST_LINE_SCHEMA).select("source_file", "line"),
        cardholders=tables.cardholders,
    )
    first = pipeline.run_once()
    expected = {
        "bronze_transactions": jobs.bronze_transactions(spark, small_tables).count(),
        "bronze_watchlist": jobs.bronze_watchlist(spark, small_tables).count(),
        "silver_transactions": jobs.silver_transactions(spark, small_tables).count(),
        "silver_watchlist": jobs.silver_watchlist(spark, small_tables).count(),
        "high_value_alerts": jobs.high_value_alerts(spark, small_tables).count(),
        "fraud_card_alerts": jobs.fraud_card_alerts(spark, small_tables).count(),
        "transaction_count_by_minute": jobs.tumbling_count(spark, small_tables).count(),
        "transaction_count_by_minute_sliding_window": jobs.sliding_count(spark, small_tables).count(),
    }
    expected["rejected_transactions"] = jobs.rejected_transactions(spark, small_tables).count()
    assert first.rows_written == expected
    assert sum(m["rows"] for m in first.rule_metrics) == expected["bronze_transactions"]
    second = pipeline.run_once()
    assert all(second.rows_written[name] == 0 for name in TABLES)
    assert second.rows_written["rejected_transactions"] == 0


def test_kafka_options_from_settings():
    # made-up credentials for the test
    opts = kafka_options('{"bootstrap_servers": "b:9092", "api_key": "k", "api_secret": "s\\"x", "topic": "card.authorizations"}')
    assert opts["subscribe"] == "card.authorizations"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'password="s\\"x";' in opts["kafka.sasl.jaas.config"]
    with pytest.raises(ValueError):
        kafka_options({"bootstrap_servers": "b:9092", "topic": "t"})


def rounded(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_reports_over_materialized_tables_match_raw(spark, small_tables):
    from cardwatch.operators import monitoring as M
    from cardwatch.plans.layers import Layers, MaterializedLayers

    tables = TableFolder(spark, small_tables)
    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    StreamingPipeline(
        spark,
        root,
        envelopes=lambda: tables.stream("card_envelopes", ENVELOPE_SCHEMA),
        watchlist_lines=lambda: tables.stream("watchlist_lines", WATCHLIST_LINE_SCHEMA).select("source_file", "line"),
        cardholders=tables.cardholders,
    ).run_once()
    raw, stored = Layers(spark, small_tables), MaterializedLayers(spark, small_tables, root)
    for report in (
        lambda L: M.top_merchants(L.silver_transactions),
        lambda L: M.high_risk_customers(L.cardholders, L.fraud_card_alerts, L.high_value_alerts),
        lambda L: M.alert_distribution(L.high_value_alerts, L.fraud_card_alerts).drop("share"),
    ):
        assert rounded(report(raw)) == rounded(report(stored))


def test_landing_folder_files_are_ingested_once(spark):
    from cardwatch.operators.bronze import bronze_watchlist
    from cardwatch.sources.landing import watchlist_landing_stream

    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)

    def drop(name, lines, n):
        path = os.path.join(landing, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))

    # made-up watchlist lines, one blank and one with an undeclared field
    drop("wl_1.json", ['{"watchlist_id":"c1","status":"active"}', "", '{"watchlist_id":2,"note":"x"}'], 1)
    bronze = bronze_watchlist(watchlist_landing_stream(spark, landing))
    out, ckpt = os.path.join(root, "bronze"), os.path.join(root, "ckpt")
    first = run_available(bronze, out, ckpt)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 2 and {r.watchlist_id for r in rows} == {"c1", "2"}
    assert all(r.source_file.endswith("wl_1.json") for r in rows)
    run_available(bronze, out, ckpt)  # a rerun with no new file adds nothing
    assert spark.read.parquet(out).count() == 2
    drop("wl_1_resend.json", ['{"watchlist_id":"c1","status":"active"}'], 2)
    run_available(bronze, out, ckpt)
    assert spark.read.parquet(out).count() == 3
    assert first.batches


def test_validity_interval_bounds_join_state(spark):
    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    tx_dir, wl_dir = os.path.join(root, "tx"), os.path.join(root, "wl")
    os.makedirs(tx_dir)
    os.makedirs(wl_dir)
    tx_schema = "transaction_id string, customer_id string, card_number string, merchant_id string, transaction_timestamp string"
    wl_schema = "watchlist_id string, status string, effective_from timestamp, source_file string"

    def streams():
        tx = spark.readStream.schema(tx_schema).option("recursiveFileLookup", "true").parquet(tx_dir)
        for c in ("merchant_name", "merchant_category", "currency", "transaction_type", "payment_channel",
                  "device_id", "city", "country", "status"):
            tx = tx.withColumn(c, F.lit(None).cast("string"))
        tx = tx.withColumn("amount", F.lit(1.0)).withColumn("is_international", F.lit(False))
        wl = spark.readStream.schema(wl_schema).option("recursiveFileLookup", "true").parquet(wl_dir)
        for c in ("watch_type", "risk_level", "action", "reason_code", "reason_description", "reported_by", "country", "city"):
            wl = wl.withColumn(c, F.lit(None).cast("string"))
        return tx, wl

    customers = cardholder_rows(spark, [{"customer_id": "C1", "updated_at": D}])
    for n, day in enumerate(range(1, 11)):
        add_file(spark, tx_dir, [(f"T{day}", "C1", f"K{day}", "M", D.replace(day=day).isoformat() + "Z")], tx_schema, n)
        add_file(spark, wl_dir, [(f"K{day}", "ACTIVE", D.replace(day=day), "f")], wl_schema, n)
    state = {}
    for offset, validity in ((100, None), (200, "1 day")):
        tx, wl = streams()
        alerts = fraud_card_alerts(tx, wl, customers, validity=validity).select("transaction_id")
        tag = validity or "none"
        totals = []
        for n in range(10, 14):  # later batches advance the watermarks
            add_file(spark, tx_dir, [(f"L{n}-{tag}", "C1", "Z", "M", D.replace(day=n + 5).isoformat() + "Z")], tx_schema, offset + n)
            add_file(spark, wl_dir, [("Y", "ACTIVE", D.replace(day=n + 5), f"g-{tag}")], wl_schema, offset + n)
            run = run_available(alerts, os.path.join(root, f"out-{tag}"), os.path.join(root, f"ckpt-{tag}"))
            totals.append(run.state_rows)
        state[tag] = totals[-1]
        got = {r.transaction_id for r in spark.read.parquet(os.path.join(root, f"out-{tag}")).collect()}
        assert {f"T{d}" for d in range(1, 11)} <= got
    assert state["1 day"] < state["none"]


def test_continuous_pipeline_picks_up_new_input(spark, small_tables):
    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    src = os.path.join(root, "envelopes")
    tables = TableFolder(spark, small_tables)
    env = tables.card_envelopes()
    env.where("offset % 2 = 0").coalesce(1).write.parquet(os.path.join(src, "part-1"))
    pipeline = StreamingPipeline(
        spark,
        os.path.join(root, "lake"),
        envelopes=lambda: spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(src),
        watchlist_lines=lambda: tables.stream("watchlist_lines", WATCHLIST_LINE_SCHEMA).select("source_file", "line"),
        cardholders=tables.cardholders,
    )
    pipeline.run_once()
    running = pipeline.start(every="1 second")
    try:
        env.where("offset % 2 = 1").coalesce(1).write.parquet(os.path.join(src, "part-2"))
        for name in ("bronze_transactions", "bronze_watchlist", "silver_transactions", "silver_watchlist",
                     "high_value_alerts", "fraud_card_alerts"):
            running[name].processAllAvailable()
    finally:
        for query in running.values():
            query.stop()
    lake = pipeline.lake
    assert lake.count("bronze_transactions") == env.count()
    assert lake.count("silver_transactions") == jobs.silver_transactions(spark, small_tables).count()
    assert lake.count("high_value_alerts") == jobs.high_value_alerts(spark, small_tables).count()
    assert lake.count("fraud_card_alerts") == jobs.fraud_card_alerts(spark, small_tables).count()


def test_stopped_run_resumes_without_loss_or_duplicates(spark, small_tables):
    import time

    from cardwatch.operators.bronze import bronze_transactions

    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    src = os.path.join(root, "envelopes")
    env = TableFolder(spark, small_tables).card_envelopes()
    for n in range(4):
        add_file(spark, src, env.where(f"offset % 4 = {n}").collect(), ENVELOPE_SCHEMA, n)
    out, ckpt = os.path.join(root, "bronze"), os.path.join(root, "ckpt")

    def stream():
        return bronze_transactions(
            spark.readStream.schema(ENVELOPE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1)
            .parquet(src)
        )

    query = (
        stream().writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
        .trigger(processingTime="1 second").start()
    )
    try:
        while not query.recentProgress or query.lastProgress["numInputRows"] == 0:
            time.sleep(0.2)
    finally:
        query.stop()  # stopped after its first micro-batch, midway through the input
    partial = spark.read.parquet(out).count()
    assert 0 < partial < env.count()

    run_available(stream(), out, ckpt)
    done = spark.read.parquet(out)
    assert done.count() == env.count()
    assert done.select("partition", "offset").distinct().count() == env.count()


def test_jobs_read_stored_tables_when_a_pipeline_root_is_set(spark, small_tables):
    tables = TableFolder(spark, small_tables)
    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    StreamingPipeline(
        spark,
        root,
        envelopes=lambda: tables.stream("card_envelopes", ENVELOPE_SCHEMA),
        watchlist_lines=lambda: tables.stream("watchlist_lines", WATCHLIST_LINE_SCHEMA).select("source_file", "line"),
        cardholders=tables.cardholders,
    ).run_once()
    raw = rounded(jobs.customer_transaction_summary(spark, small_tables))
    spark.conf.set(jobs.PIPELINE_ROOT_CONF, root)
    try:
        stored_df = jobs.customer_transaction_summary(spark, small_tables)
        files = stored_df.inputFiles()
        stored = rounded(stored_df)
    finally:
        spark.conf.unset(jobs.PIPELINE_ROOT_CONF)
    assert stored == raw
    assert any("silver_transactions" in f for f in files)
    assert not any("card_envelopes" in f for f in files)


def test_late_rows_are_dropped_by_the_join_and_recovered_once(spark):
    import json

    from cardwatch.operators.bronze import bronze_transactions, bronze_watchlist
    from cardwatch.operators.silver import silver_transactions, silver_watchlist
    from cardwatch.streaming.late_data import late_data_join, recover_late_alerts

    root = tempfile.mkdtemp(prefix="cardwatch-test-")
    tx_dir, wl_dir = os.path.join(root, "tx"), os.path.join(root, "wl")
    os.makedirs(tx_dir)
    os.makedirs(wl_dir)
    people = cardholder_rows(spark, [{"customer_id": "C1", "email": "a@example.com"}])
    streams = [spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path) for schema, path in ((ENVELOPE_SCHEMA, tx_dir), (WATCHLIST_LINE_SCHEMA, wl_dir))]

    def record(n, time):  # made-up transaction
        payload = {"transaction_id": f"T{n}", "customer_id": "C1", "card_number": "4000", "merchant_id": "M1", "transaction_timestamp": time.isoformat()}
        return (b"C1", json.dumps(payload).encode(), "card.authorizations", 0, n, time, 0)

    def listed(n, card, time):  # made-up watchlist line
        line = {"watchlist_id": card, "effective_from": time.strftime("%d-%b-%Y %H:%M:%S")}
        return (f"/l/{n}.json", 1, D, json.dumps(line))

    batches = [
        ([record(1, at(10, 0)), record(1, at(10, 0))], [listed(1, "4000", at(10, 0))]),
        ([record(2, at(12, 0))], [listed(2, "other", at(12, 0))]),
        ([record(5, at(12, 1))], [listed(5, "other", at(12, 1))]),  # rows are judged by the watermark of the batch before
        ([record(3, at(10, 30)), record(3, at(10, 30)), record(4, at(12, 5))], [listed(3, "4000", at(9, 0))]),  # T3 and the entry come too late
    ]
    dropped = 0
    for n, (records, lines) in enumerate(batches):
        add_file(spark, tx_dir, records, ENVELOPE_SCHEMA, n)
        add_file(spark, wl_dir, lines, WATCHLIST_LINE_SCHEMA, n)
        stored, run = late_data_join(*streams, people, root)
        dropped += run.late_rows_dropped
    assert sorted(r.transaction_id for r in stored.collect()) == ["T1", "T1", "T2", "T4", "T5"] and dropped >= 3

    every = [spark.createDataFrame([row for batch in batches for row in batch[side]], schema) for side, schema in ((0, ENVELOPE_SCHEMA), (1, WATCHLIST_LINE_SCHEMA))]
    expected = fraud_card_alerts(silver_transactions(bronze_transactions(every[0])), silver_watchlist(bronze_watchlist(every[1])), people)
    for _ in range(2):  # the second time nothing is missing
        found = {r.alert_id: (r.alert_rows, r.recovered_rows) for r in recover_late_alerts(expected, root).collect()}
        assert found == {"FRAUD-T1-4000": (4, 2), "FRAUD-T2-4000": (2, 1), "FRAUD-T3-4000": (4, 4), "FRAUD-T4-4000": (2, 1), "FRAUD-T5-4000": (2, 1)}


def test_state_rows_are_counted_only_on_request(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.createDataFrame([(1,), (2,), (2,), (3,)], "id bigint").write.parquet(source)
    counted = {}
    for count_rows in (True, False):
        out = str(tmp_path / f"out-{count_rows}")
        with stateful_streams(spark, count_rows):
            run = run_available(spark.readStream.schema("id bigint").parquet(source).dropDuplicates(["id"]), out, f"{out}-checkpoint")
        assert sorted(row.id for row in spark.read.parquet(out).collect()) == [1, 2, 3]
        counted[count_rows] = run.state_rows
    assert counted == {True: 3, False: 0}
