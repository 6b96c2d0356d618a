"""Fingerprints, links and components against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.simhash import fingerprint, near_duplicates, near_links, one_of_each_group

SCHEMA = "doc_id bigint, text string"


@pytest.mark.parametrize("bits", [1, 2, 3, 5])
def test_no_link_within_the_distance_is_lost(spark, bits):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), n)) for c in centres for n in (0, 1, 2, 3, 4, 5) for _ in range(6)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {tuple(r) for r in near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), bits).collect()}
    expected = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= bits}
    assert expected and found == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_large_sides_are_never_broadcast(spark, capsys, tmp_path):
    """Spark takes these few and well compressed files for a table small enough to broadcast."""
    path = str(tmp_path / "prints")
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(path)
    near_links(spark.read.parquet(path)).explain()
    near_duplicates(spark.createDataFrame([(1, "a b c d"), (2, "e f g h")], SCHEMA)).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(5, "one two three four"), (2, "ONE two  three\nfour"), (None, "one two three four"), (9, None), (8, ""), (7, " \n"), (4, "two"), (4, "two"), (3, long)]
    found = sorted((r.component_id, r.doc_id is None, r.doc_id or 0) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(2, False, 2), (2, False, 5), (2, True, 0), (3, False, 3), (4, False, 4), (4, False, 4), (7, False, 7), (7, False, 8), (7, False, 9)]
    assert fingerprint(None) == 0
    assert one_of_each_group(spark.createDataFrame(rows, SCHEMA).coalesce(1)).count() == 4
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
