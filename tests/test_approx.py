"""Approximate distinct counts stay within 5% of the exact ones."""

from pyspark.sql import functions as F

from cardwatch.operators.monitoring import device_alerts
from cardwatch.plans import jobs


def test_volume_counters_approx_within_tolerance(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        exact = jobs.volume_counters(spark, tables).first()
        approx = jobs.volume_counters_approx(spark, tables).first()
        assert approx.transactions == exact.transactions
        assert abs(approx.total_amount - exact.total_amount) < 1e-6 * max(1.0, abs(exact.total_amount))
        assert abs(approx.distinct_customers - exact.distinct_customers) <= 0.05 * exact.distinct_customers


def test_device_alerts_approx_within_tolerance(spark, odd_tables):
    exact = {r.device_id: r for r in jobs.device_alerts(spark, odd_tables).collect()}
    approx = {r.device_id: r for r in jobs.device_alerts_approx(spark, odd_tables).collect()}
    assert exact.keys() == approx.keys()
    for device, row in exact.items():
        assert approx[device].alerts == row.alerts
        tolerance = -(-0.05 * row.distinct_cards // 1)  # 5%, rounded up to a whole card
        assert abs(approx[device].distinct_cards - row.distinct_cards) <= tolerance


def test_device_sketches_count_few_and_many_cards(spark):
    cards = spark.range(30_000).select(F.lit("busy").alias("device_id"), F.col("id").cast("string").alias("card_number"))
    few = [("one", "A"), ("one", "A"), ("blank", ""), ("none", None), (None, "B"), (None, "C")]
    fraud = cards.union(spark.createDataFrame(few, "device_id string, card_number string"))
    found = {r.device_id: (r.alerts, r.distinct_cards) for r in device_alerts(fraud, approx=True).collect()}
    assert abs(found["busy"][1] - 30_000) <= 1_500
    assert {k: v for k, v in found.items() if k != "busy"} == {"one": (2, 1), "blank": (1, 1), "none": (1, 0), None: (2, 2)}


def test_device_alerts_keep_no_full_sketch_per_device(spark, capsys):
    device_alerts(spark.createDataFrame([("D", "A")], "device_id string, card_number string"), approx=True).explain()
    plan = capsys.readouterr().out
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
