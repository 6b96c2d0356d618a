"""Quality counts against plain Python, and cutoffs against the exact binomial bound."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cardwatch.llm.quality import binomial_tail, judge_quality, quality_features

SCHEMA = "doc_id bigint, text string, lang string, n_words int"


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice, covered, seen, repeats = Counter(runs), set(), set(), 0
    for i, run in enumerate(runs):
        if twice[run] > 1:
            covered |= set(range(i, i + 8))
    for line in text.split("\n"):
        if line.split():
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("ab") for _ in range(n)) for n in (7, 8, 9, 15, 16, 17, 40, 300)]
    texts += [None, "", " \t\n", "x y z", "é | é\n é | é\né | é\n\n", "same line\nsame line\nother", "a b c d e f g h " * 3]
    rows = quality_features(spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in sorted(rows, key=lambda r: r.doc_id)] == [_counts(t) for t in texts]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 500), (3, 500), (40, 5000)]
    rows = spark.createDataFrame(cases, "k int, n int").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.01).alias("tail")).collect()
    for r in rows:
        exact = sum(math.comb(r.n, i) * 0.01**i * 0.99 ** (r.n - i) for i in range(r.k + 1))
        assert math.isclose(r.tail, exact if r.k < r.n * 0.01 else 1.0, rel_tol=1e-6)


def test_calibrated_rules_reject_bad_documents_and_keep_good_ones(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    good = [(i, " ".join(word() for _ in range(25)), "en", 0) for i in range(600)]
    loud = [(i, " ".join(word() + "!!" for _ in range(25)), "en", 0) for i in range(600, 700)]
    other = [(i, " ".join(word() + "!!" for _ in range(25)), lang, 0) for i, lang in ((800, "de"), (801, None))]
    odd = [(None, None, None, 0), (900, "too short", "en", 0)]
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(700)], "doc_id bigint, quality int")
    docs = quality_features(spark.createDataFrame(good + loud + other + odd, SCHEMA))
    kept = [r.doc_id for r in judge_quality(docs, labels, max_false_rejection=0.1).where("kept").collect()]
    assert sorted(kept) == [*range(600), 800, 801]  # no labels in the other languages: base rules only
    assert judge_quality(docs, labels.limit(0)).where("kept").count() == 702
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_languages_with_few_labels_take_the_pooled_cutoff(spark):
    rng = random.Random(3)
    text = lambda mark: " ".join("".join(rng.choices("abcdefghij", k=6)) + mark for _ in range(25))
    good = [(i, text(""), "en" if i < 1000 else "es", 0) for i in range(1060)]
    loud_by_habit = [(i, text("!"), "fr", 0) for i in (2000, 2001)]
    unlabelled = [(3000, text("!"), "en", 0), (3001, text("!"), "es", 0), (3002, text("!"), "fr", 0), (3003, text("!"), "de", 0)]
    docs = quality_features(spark.createDataFrame(good + loud_by_habit + unlabelled, SCHEMA))
    labels = spark.createDataFrame([(row[0], 1) for row in good + loud_by_habit], "doc_id bigint, quality int")
    kept = {r.doc_id for r in judge_quality(docs, labels).where("kept").collect()}
    assert kept == {*range(1060), 2000, 2001, 3002, 3003}  # French labels speak against the cutoff, German has none
