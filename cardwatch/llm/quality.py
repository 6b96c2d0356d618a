"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import broadcast_if_bounded, stored

#: What each rule looks at, from 0 to 1 and higher for worse, as SQL over the feature columns. Characters per
#: word go by their square root: good text has few, so their cutoffs lie closer together near 0.
RULES = {
    "symbol_share": "sqrt(try_divide(n_symbols, n_words))",
    "shout_share": "sqrt(try_divide(n_shouts, n_words))",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
}
FEATURES = ("n_words", "word_chars", "n_symbols", "n_shouts", "n_lines", "n_dup_lines", "n_repeat_words")

_BLANK = r"[\x20\x09-\x0D]+"
_WINDOW = 8  # words
_LEVELS = 20  # cutoffs tried, evenly spaced from 0 to 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that the text has at least twice."""
    keys = F.transform(words, lambda word: F.xxhash64(word))
    windows = _let(keys, lambda k: F.transform(F.sequence(F.lit(1), F.size(k) - _WINDOW + 1), lambda at: F.xxhash64(F.slice(k, at, _WINDOW))))

    def starts(found: Column) -> Column:
        """Where repeated windows start, ascending; equal windows are neighbours once sorted."""

        def repeated(sorted_windows: Column) -> Column:
            def twin(x: Column, i: Column) -> Column:
                same = [F.coalesce(F.get(sorted_windows, i + step)["key"] == x["key"], F.lit(False)) for step in (-1, 1)]
                return same[0] | same[1]

            return F.sort_array(F.transform(F.filter(sorted_windows, twin), lambda x: x["at"]))

        return _let(F.sort_array(F.transform(found, lambda key, at: F.struct(key.alias("key"), at.alias("at")))), repeated)

    def covered(at: Column) -> Column:
        """Words under windows that start at ``at``, overlaps counted once."""
        own = F.transform(at, lambda x, i: F.least(F.lit(_WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(_WINDOW))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    any_twice = lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), _let(starts(found), covered)).otherwise(0)
    return F.when(F.size(words) > _WINDOW, _let(windows, any_twice)).otherwise(0)


def quality_features(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts in :data:`FEATURES`, ``text_key`` (a hash of the text) and ``base_failed``.

    Words are what white space separates, lines what line feeds separate.
    ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal to an earlier
    one, ``n_symbols`` the characters ``#*$%&|<>``, ``n_shouts`` exclamation marks.
    A document fails the base rules with fewer than 20 words, or if over 30% of
    them are in repeated windows. A NULL text has no words. Columns of ``docs``
    with these names are replaced.
    """
    kept = docs.drop(*FEATURES, "text_key", "base_failed", "_words", "_lines")
    text = F.coalesce("text", F.lit(""))
    split = kept.withColumns(
        {"_words": F.array_remove(F.split(text, _BLANK), ""), "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))}
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_shouts": F.regexp_count(text, F.lit("!")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }
    featured = split.withColumns({name: count.cast("bigint") for name, count in counts.items()} | {"text_key": F.xxhash64(text)}).drop("_words", "_lines")
    return featured.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))


def _log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1, by Stirling's series seven places up."""
    product = x
    for i in range(1, 7):
        product = product * (x + i)
    y = x + 7
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5))) - F.log(product)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of a binomial X with ``n`` trials of probability ``p``, for k < n p; 1 for larger k."""
    k, n = k.cast("double"), n.cast("double")
    at_k = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    # each smaller count's probability follows from the one above it
    down = F.when(k >= 1, F.sequence(k.cast("bigint"), F.lit(1).cast("bigint"), F.lit(-1).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    first = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    return F.when(k < n * p, at_k * F.aggregate(down, first, add, lambda state: state["total"])).otherwise(1.0)


def _level() -> Column:
    """The first of the evenly spaced cutoffs that no rule's share exceeds."""
    return F.greatest(*(F.least(F.lit(_LEVELS), F.coalesce(F.ceil(F.expr(share) * _LEVELS), F.lit(0))) for share in RULES.values())).cast("int")


def calibrated_cutoffs(good: DataFrame, stratum: str, max_false_rejection: float, error: float) -> DataFrame:
    """``(stratum, cutoff)``: the strictest cutoff for all rules together that is proven safe on ``good`` documents.

    Cutoffs are tested from loose to strict until one fails, so they share one error
    probability: ``error`` divided by the strata and their pool. A cutoff fails unless
    so few rejections would be less likely than that, were more than
    ``max_false_rejection`` of good documents rejected (exact binomial test).

    A stratum with too few documents to prove any cutoff takes the one proven on all
    strata together, or the next looser one that rejects at most
    ``max_false_rejection`` of the stratum's own. Strata without a cutoff have no row.
    """
    counts = stored(good.groupBy(stratum, _level().alias("level")).agg(F.count("*").alias("docs")), "levels")
    error /= counts.select(stratum).distinct().count() + 1

    def tried(levels: DataFrame, *keys: str) -> DataFrame:
        """Every cutoff with the documents above it; stricter ones reject no fewer, so the strictest proven one ends the sequence."""
        totals = levels.groupBy(*keys).agg(F.sum("docs").alias("n"), F.collect_list(F.struct("level", "docs")).alias("levels"))
        each = totals.withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))))
        above = F.aggregate(F.filter("levels", lambda x: x["level"] > F.col("cutoff")), F.lit(0).cast("bigint"), lambda total, x: total + x["docs"])
        return each.withColumn("above", above)

    proven = binomial_tail(F.col("above"), F.col("n"), max_false_rejection) <= error
    pooled = tried(counts.groupBy("level").agg(F.sum("docs").alias("docs"))).where(proven).agg(F.min("cutoff")).first()[0]
    too_few = F.pow(F.lit(1 - max_false_rejection), F.col("n")) > error
    borrowed = too_few & (F.col("cutoff") >= F.lit(pooled).cast("int")) & (F.col("above") <= max_false_rejection * F.col("n"))
    return tried(counts, stratum).where(proven | borrowed).groupBy(stratum).agg(F.min("cutoff").alias("cutoff"))


def judge_quality(featured: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.01, error: float = 0.05) -> DataFrame:
    """``featured`` (from :func:`quality_features`) with ``kept``: false if a base rule or a calibrated rule rejects it.

    ``labels (doc_id, quality)`` calibrates the rules per ``stratum`` so that, with
    probability 1 - ``error``, they reject at most ``max_false_rejection`` of its good
    documents (quality 1) that pass the base rules. Copies of a text count once,
    since they are no independent evidence; a document also labelled bad is not
    good. For strata with too few labels this holds over all strata together;
    those with none are held to the base rules only. Rows without a stratum form one.
    """
    featured = stored(featured.drop("kept"), "quality")
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("_quality")).where("_quality = 1")
    holdout = featured.where("not base_failed").join(good, "doc_id", "left_semi").select(stratum, "text_key", *FEATURES).dropDuplicates([stratum, "text_key"])
    cutoffs = stored(calibrated_cutoffs(holdout, stratum, max_false_rejection, error).select(F.col(stratum).alias("_stratum"), F.col("cutoff").alias("_cutoff")), "cutoffs")
    known = broadcast_if_bounded(cutoffs, F.coalesce(F.octet_length(F.col("_stratum").cast("string")), F.lit(0)) + 16)
    judged = featured.join(known, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    rejected = F.coalesce(_level() > F.col("_cutoff"), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("_stratum", "_cutoff")
