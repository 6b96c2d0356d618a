"""Benchmark passages in documents, against a search of every window."""

import random
import re

from cardwatch.llm.decontaminate import benchmark_overlap

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _expected(text, items):
    words = _WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hit, matched = set(), set()
    for item, other in items:
        own = _WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in other or ""))
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and item is not None and tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                matched.add(item)
    return len(words), len(hit), sorted(matched)


def test_equals_brute_force_on_few_different_words(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "É", "Cd", "7"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 9, 10, 11, 14, 25, 40])] + [(50, None), (51, "..."), (None, text(4)), (2, text(12))]
    docs = [(i, text(rng.randrange(0, 90))) for i in range(60)] + [(100, None), (101, ""), (None, items[5][1]), (1, items[4][1] + "!"), (1, "x y z")]
    docs += [(200, f"start {items[6][1]} end"), (201, items[3][1].replace(" ", "-"))]
    found = benchmark_overlap(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    rows = sorted(((r.doc_id, r.n_words, r.n_hit, list(r.item_ids)) for r in found.collect()), key=key)
    assert rows == sorted(((i, *_expected(t, items)) for i, t in docs), key=key)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", 3)], "doc_id bigint, text string, n_hit int"), spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, items).collect()] == [(1, "a b", 2, 0, [])]
    assert benchmark_overlap(docs.limit(0), items).count() == 0
