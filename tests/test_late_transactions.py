"""Late rows against an all-pairs Python computation, with bursts sharing one broker time."""

import datetime as dt
import random

from cardwatch.operators.ingestion import late_transactions
from helpers import silver_rows

BASE = dt.datetime(2026, 3, 2, 10, 0)


def test_late_rows_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        # a third of the rows arrive at one broker instant (a burst)
        arrival = BASE + dt.timedelta(minutes=30) if i % 3 == 0 else BASE + dt.timedelta(seconds=rng.randint(0, 3600))
        event = None if i % 17 == 0 else arrival - dt.timedelta(minutes=rng.choice([0, 1, 4, 6, 30, 120]))
        rows.append((arrival, event))
    silver = silver_rows(
        spark,
        [
            {"transaction_id": f"T{i}", "customer_id": "C", "card_number": "K", "merchant_id": "M",
             "transaction_timestamp": None if e is None else e.isoformat() + "Z"}
            for i, (_, e) in enumerate(rows)
        ],
    )

    arrivals = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(rows)], "kafka_offset long, arrival timestamp")
    silver = silver.drop("kafka_timestamp").join(arrivals, "kafka_offset").withColumnRenamed("arrival", "kafka_timestamp")

    expected = {}
    for i, (a, e) in enumerate(rows):
        if e is None:
            continue
        seen = [e2 for a2, e2 in rows if a2 < a and e2 is not None]
        if seen and e < max(seen) - dt.timedelta(minutes=5):
            expected[i] = (max(seen) - e).total_seconds()
    for ranges in (1, 3, 16):
        got = {
            r.kafka_offset: r.lateness_seconds
            for r in late_transactions(silver, ranges=ranges).select("kafka_offset", "lateness_seconds").collect()
        }
        assert got == expected


def test_broker_times_are_never_broadcast(spark, capsys, tmp_path):
    """Spark takes a few well compressed files for a table small enough to broadcast."""
    path = str(tmp_path / "silver")
    silver_rows(spark, [{"transaction_id": "T", "transaction_timestamp": "2026-03-02T10:00:00Z"}]).write.parquet(path)
    late_transactions(spark.read.parquet(path), ranges=1).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [kafka_timestamp" in plan and "BroadcastHashJoin [kafka_timestamp" not in plan
