"""Card activity, limits as of a time and amount summaries against plain Python, on rows made up for the tests."""

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import amount_summaries
from cardwatch.operators.as_of import as_of_join
from cardwatch.operators.card_activity import card_country_hops, card_sessions
from cardwatch.operators.monitoring import alert_rollup
from cardwatch.plans import jobs
from cardwatch.streaming import upserts
from cardwatch.streaming.card_activity import pass_first_seen, raise_velocity_alerts
from cardwatch.streaming.runs import run_available

T0 = dt.datetime(2026, 3, 2, 23, 0)
MINUTES = dt.timedelta(minutes=1)


@pytest.fixture
def folder():
    path = tempfile.mkdtemp(prefix="cardwatch-test-")
    os.mkdir(os.path.join(path, "in"))
    return path


def add(spark, folder, rows, schema, n):
    path = os.path.join(folder, "in", f"update-{n}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(os.path.join(folder, "in"))


def expected_alerts(rows):
    first = {}
    for card, tid, at in rows:
        if at is not None:
            first[card, tid] = min(at, first.get((card, tid), at))
    cards = defaultdict(list)
    for (card, tid), at in first.items():
        cards[card].append((at, tid))
    found = set()
    for card, uses in cards.items():
        last = None
        for at in sorted({at for at, _ in uses}):
            near = sorted(tid for t, tid in uses if at - 10 * MINUTES <= t <= at)
            if len(near) >= 3:
                if last is None or at - last > 10 * MINUTES:
                    found.add((card, at, len(near), tuple(near)))
                last = at
    return found


@pytest.mark.parametrize("updates", [1, 4])
def test_each_burst_of_uses_is_alerted_once(spark, folder, updates):
    rng, schema = random.Random(3), "card_number string, transaction_id string, event_time timestamp"
    # one busy card, three quiet ones; whole minutes give ties and gaps of exactly ten minutes
    times = sorted(rng.randint(0, 900) for _ in range(260))
    rows = [(rng.choice("AAABCD"), f"T{i}", T0 + m * MINUTES) for i, m in enumerate(times)]
    rows += [(card, tid, at) for card, tid, at in rows[:20]] + [("A", "T-none", None)]
    rows.sort(key=lambda r: (r[2] is None, r[2] or T0))
    size = -(-len(rows) // updates)
    for n in range(updates):
        add(spark, folder, rows[n * size : (n + 1) * size], schema, n)
        raise_velocity_alerts(stream(spark, folder, schema), folder)
    got = [(r.card_number, r.alert_time, r.uses, tuple(r.transaction_ids)) for r in spark.read.parquet(f"{folder}/alerts").collect()]
    wanted = expected_alerts(rows)
    assert len(wanted) > 5
    if updates == 1:
        assert set(got) == wanted and len(got) == len(wanted)
    else:  # an update may end between uses of one minute, of which an alert then counts the earlier ones
        assert sorted(g[:2] for g in got) == sorted(w[:2] for w in wanted)


def test_uses_are_forgotten_when_no_burst_can_go_on_from_them(spark, folder):
    schema = "card_number string, transaction_id string, event_time timestamp"
    for n, start in enumerate((0, 600)):
        add(spark, folder, [("A", f"T{n}-{i}", T0 + (start + i) * MINUTES) for i in range(3)], schema, n)
        raise_velocity_alerts(stream(spark, folder, schema), folder)
    # the second update still reads those of the first, as they were the newest; a third one does not
    add(spark, folder, [("B", "T9", T0 + 601 * MINUTES)], schema, 2)
    raise_velocity_alerts(stream(spark, folder, schema), folder)
    last = spark.read.parquet(f"{folder}/uses").where("batch_id = 2")
    assert {r.transaction_id for r in last.collect()} == {"T1-0", "T1-1", "T1-2", "T9"}
    assert spark.read.parquet(f"{folder}/alerts").count() == 2


@pytest.mark.parametrize("updates", [1, 3])
def test_repeated_transactions_pass_once_an_hour(spark, folder, updates):
    rng, schema = random.Random(5), "transaction_id string, kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint"
    rows = sorted((T0 + rng.randint(0, 500) * MINUTES, i % 3, i, rng.choice(["hot", "hot", "T1", "T2", f"one-{i}"])) for i in range(300))
    passed, wanted = {}, []
    for at, _, offset, tid in rows:
        if tid not in passed or at - passed[tid] >= 60 * MINUTES:
            passed[tid] = at
            wanted.append(offset)
    size = -(-len(rows) // updates)
    for n in range(updates):
        add(spark, folder, [(tid, at, part, offset) for at, part, offset, tid in rows[n * size : (n + 1) * size]], schema, n)
        pass_first_seen(stream(spark, folder, schema), folder)
    assert sorted(r.kafka_offset for r in spark.read.parquet(f"{folder}/table").collect()) == sorted(wanted)


def test_a_late_transaction_joins_two_open_sessions(spark, folder):
    schema = "card_number string, event_time timestamp, amount double"
    sessions = card_sessions(stream(spark, folder, schema))
    out, checkpoint = f"{folder}/out", f"{folder}/checkpoint"
    add(spark, folder, [("A", T0, 1.0), ("A", T0 + 31 * MINUTES, 2.0), ("B", T0, float("nan")), ("B", None, 1.0)], schema, 0)
    run_available(sessions, out, checkpoint)
    # exactly 30 minutes still belong together
    add(spark, folder, [("A", T0 + 30 * MINUTES, 4.0), ("C", T0 + 300 * MINUTES, 1.0)], schema, 1)
    run_available(sessions, out, checkpoint)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("A", T0, T0 + 61 * MINUTES, 3, 7.0), ("B", T0, T0 + 30 * MINUTES, 1, None)]


def test_country_hops_cross_midnight(spark):
    def use(tid, minute, country, channel="POS", offset=0):
        at = T0 + minute * MINUTES
        return ("K", tid, channel, country, at, at, 0, offset)

    rows = [
        use("a", 50, "DE"), use("b", 70, " de "), use("c", 110, "FR"), use("c", 400, "DE", offset=1),
        use("d", 171, "DE"), use("e", 172, "FR", "ONLINE"), use("f", 173, " "), use("g", 173, None), use("h", 231, "IT"),
    ]
    schema = "card_number string, transaction_id string, payment_channel string, country string, event_time timestamp, kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint"
    got = [(r.from_transaction_id, r.to_transaction_id, r.from_country, r.seconds_apart) for r in card_country_hops(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got) == [("b", "c", " de ", 2400.0), ("d", "h", "DE", 3600.0)]


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(11)
    versions = sorted({(rng.choice("AAAB"), T0 + rng.randint(0, 3000) * MINUTES) for _ in range(60)})
    rows = [(i, rng.choice(["A", "A", "B", "unknown", None]), None if i % 19 == 0 else T0 + rng.randint(-100, 3100) * MINUTES) for i in range(400)]
    joined = as_of_join(
        spark.createDataFrame(rows, "i int, k string, t timestamp"), spark.createDataFrame(versions, "k string, since timestamp"), "k", "t", "since", span=3_600_000_000
    )
    got = {r.i: r.version and r.version.since for r in joined.collect()}

    def valid(key, at):
        times = [since for k, since in versions if k == key]
        return max((s for s in times if at is None or s <= at), default=min(times, default=None))

    assert got == {i: valid(key, at) for i, key, at in rows}


def test_merchant_percentiles_come_from_mergeable_hours(spark, small_tables, folder):
    amounts = defaultdict(list)
    for r in jobs.layers(spark, small_tables).silver_transactions.where("amount is not null and not isnan(amount)").select("merchant_id", "amount").collect():
        amounts[r.merchant_id].append(r.amount)
    got = {r.merchant_id: r for r in jobs.merchant_amount_percentiles(spark, small_tables).collect()}
    assert got.keys() == amounts.keys()
    for merchant, values in amounts.items():
        row, n = got[merchant], len(values)
        assert row.transactions == n and row.median_amount <= row.p95_amount
        for share, v in ((0.5, row.median_amount), (0.95, row.p95_amount)):
            assert sum(x < v for x in values) <= (share + 0.02) * n and sum(x <= v for x in values) >= (share - 0.02) * n


def test_new_amounts_change_only_the_summaries_of_their_hours(spark, folder):
    schema = "merchant_id string, event_time timestamp, amount double"
    updates = amount_summaries.hourly_summaries(stream(spark, folder, schema))
    add(spark, folder, [("M", T0 + i * MINUTES, float(i)) for i in range(120)] + [("M", None, 5.0), ("N", T0, None)], schema, 0)
    upserts.upsert_stream(updates, f"{folder}/table", f"{folder}/checkpoint")
    add(spark, folder, [("M", T0, 1000.0)], schema, 1)
    upserts.upsert_stream(updates, f"{folder}/table", f"{folder}/checkpoint")
    changed = upserts.read_deltas(spark, f"{folder}/table").where("batch_id = 1").select("period.*", "transactions").collect()
    assert [tuple(r) for r in changed] == [("M", T0, 61)]
    table = upserts.current(spark, f"{folder}/table", "period")
    assert [r.transactions for r in amount_summaries.merchant_amount_percentiles(table).collect()] == [122]
    later = amount_summaries.merchant_amount_percentiles(table, since="2026-03-03T00:00:00Z", until="2026-03-03T01:00:00Z").first()
    assert (later.transactions, later.median_amount) in {(60, 89.0), (60, 90.0)}


def test_rollup_tells_missing_places_from_subtotals(spark):
    over = spark.createDataFrame([("C1", None, None, 5.0), ("C1", None, "Rome", 7.0), ("C2", "IT", "Rome", float("nan"))], "customer_id string, country string, city string, amount double")
    fraud = spark.createDataFrame([], "alert_type string, customer_id string, transaction_country string, transaction_city string, amount double")
    rows = {(r.level, r.country, r.city): (r.alerts, r.customers, r.total_amount) for r in alert_rollup(over, fraud).collect()}
    assert rows == {
        (0, None, None): (3, 2, 12.0), (1, None, None): (3, 2, 12.0), (2, None, None): (2, 1, 12.0), (2, "IT", None): (1, 1, None),
        (3, None, None): (1, 1, 5.0), (3, None, "Rome"): (1, 1, 7.0), (3, "IT", "Rome"): (1, 1, None),
    }
    assert alert_rollup(over.where(F.lit(False)), fraud).count() == 0
