"""Find credentials in documents, with a random forest to tell them from harmless look-alikes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import broadcast_if_bounded, stored

# What is assigned to a password, token, secret or key: all between quotes, or up to a blank without closing marks.
_ASSIGNED = r"""(?<=[=:>\s"'])(?<=[=:>]\s{0,2}["']?)(?<=(?i:password|passwd|passphrase|pwd|token|secret|key)["']?\s{0,2}(?:=>|:=|=|:)\s{0,2}"""
_VALUE = rf"""{_ASSIGNED}["'])[^"'\r\n]++(?=["'])|{_ASSIGNED})[^\s"'=>:](?:[^\s"']*[^\s"',;.)\]}}])?"""
# Keys that providers mark by how they start.
_PREFIXED = r"(?<![A-Za-z0-9+/_-])(?:A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9+/_-])|(?:gh[opsur]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abeprs]-|AIza)[A-Za-z0-9_-]{16,}+)"
# A run of 16 or more key characters with a digit among them.
_KEY_LIKE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
_CANDIDATE = f"{_VALUE}|{_PREFIXED}|{_KEY_LIKE}"
_CONTEXT_CHARS = 60
_KINDS = {"lower": "a-z", "upper": "A-Z", "digit": "0-9", "mark": "^a-zA-Z0-9"}
_TRANSITIONS = {f"{one}_{next_}": f"(?<=[{_KINDS[one]}])[{_KINDS[next_]}]" for one in _KINDS for next_ in _KINDS}
_SHAPE = ["length", "variety", "dictionary_share", *_TRANSITIONS]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every run of characters in ``text`` that could be a credential, with what stands around it.

    These are values assigned to a password, token, secret or key, keys with a
    provider's prefix, and long runs of key characters with a digit.
    Columns: doc_id, path, ``nth`` (0 for the document's first), candidate,
    ``before`` and ``after`` (up to 60 characters). NULL texts have none.
    """
    around, found = F.split("text", _CANDIDATE, -1), F.regexp_extract_all("text", F.lit(_CANDIDATE), F.lit(0))
    matches = F.transform(
        "_found",
        lambda match, i: F.struct(
            i.alias("nth"),
            match.alias("candidate"),
            F.right(F.get("_around", i), F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(F.get("_around", i + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
        ),
    )
    texts = docs.select("doc_id", F.col(path).alias("path"), "text").where(F.col("text").rlike(_CANDIDATE))
    return texts.select("doc_id", "path", around.alias("_around"), found.alias("_found")).select("doc_id", "path", F.inline(matches))


def _word_parts(candidate: str) -> Column:
    """The candidate's runs of three or more letters, cut where a capital starts, in lower case."""
    return F.transform(F.regexp_extract_all(candidate, F.lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}"), F.lit(0)), F.lower)


def dictionary_words(docs: DataFrame, candidates: DataFrame, min_documents: int = 5) -> DataFrame:
    """``(word)``: those parts of candidates that stand as words in at least ``min_documents`` documents."""
    parts = stored(candidates.select(F.explode(_word_parts("candidate")).alias("word")).distinct(), "parts")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    used = words.join(broadcast_if_bounded(parts, F.octet_length("word") + 16), "word", "left_semi")
    return used.groupBy("word").count().where(F.col("count") >= min_documents).select("word")


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The figures and context words that the forest looks at; ``findings`` is read twice, so pass a stored table."""
    parts = findings.select("candidate").distinct().select("candidate", F.explode(_word_parts("candidate")).alias("word"))
    covered = parts.join(dictionary, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("_covered"))
    length = F.length("candidate").cast("double")
    context = F.concat(
        F.transform(F.split(F.coalesce(F.col("path").cast("string"), F.lit("")), "[/.]"), lambda part: F.concat(F.lit("path "), part)),
        F.transform(F.slice(F.reverse(F.array_remove(F.split(F.lower("before"), r"[^\p{L}]+"), "")), 1, 2), lambda word: F.concat(F.lit("before "), word)),
        F.transform(F.slice(F.array_remove(F.split(F.lower("after"), r"[^\p{L}]+"), ""), 1, 1), lambda word: F.concat(F.lit("after "), word)),
    )
    return findings.join(covered, "candidate", "left").withColumns(
        {"length": length, "variety": F.size(F.array_distinct(F.split("candidate", ""))) / length, "dictionary_share": F.coalesce(F.col("_covered") / length, F.lit(0.0)), "context": context}
        | {name: F.regexp_count("candidate", F.lit(pattern)) / length for name, pattern in _TRANSITIONS.items()}
    ).drop("_covered")


def train_filter(labelled: DataFrame, dictionary: DataFrame, max_per_class: int = 10_000, trees: int = 30, seed: int = 7) -> PipelineModel:
    """A random forest on ``labelled`` findings: columns of :func:`find_candidates` and ``is_secret``.

    Looks at the candidate's length, how often a character of one kind follows one of
    another, how much of it dictionary words cover, its path, and the words beside it. At most
    ``max_per_class`` findings of each class are used, chosen by hash.
    """
    by_hash = [F.xxhash64("candidate", "doc_id", "nth"), "candidate"]
    sample = [labelled.where(F.col("is_secret") == secret).orderBy(*by_hash).limit(max_per_class) for secret in (True, False)]
    rows = stored(_with_features(stored(sample[0].unionByName(sample[1]), "labelled"), dictionary).withColumn("label", F.col("is_secret").cast("double")), "training")
    hashing = HashingTF(inputCol="context", outputCol="context_counts", numFeatures=256)
    assembler = VectorAssembler(inputCols=[*_SHAPE, "context_counts"], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, featureSubsetStrategy="0.3")
    model = forest.fit(assembler.transform(hashing.transform(rows)))
    return PipelineModel([hashing, assembler, model])


def scan_secrets(docs: DataFrame, labelled: DataFrame, path: str = "source", min_probability: float = 0.5) -> DataFrame:
    """Every candidate in ``docs (doc_id, text, <path>)`` with ``probability`` and ``is_secret``.

    ``labelled`` findings train the filter. If they lack secrets or harmless findings
    there is nothing to learn: every candidate is taken for a secret, its probability NULL.
    Documents without candidates have no row; repeated documents repeat theirs.
    """
    found, labelled = stored(find_candidates(docs, path), "candidates"), stored(labelled, "labelled")
    shown = ["doc_id", "path", "nth", "candidate", "before", "after"]
    classes = labelled.agg(F.count_if("is_secret"), F.count_if(~F.col("is_secret"))).first()
    if not all(classes):
        return found.select(*shown, F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    dictionary = stored(dictionary_words(docs, found.select("candidate").union(labelled.select("candidate"))), "dictionary")
    scored = train_filter(labelled, dictionary).transform(_with_features(found, dictionary))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(*shown, probability.alias("probability"), (probability >= min_probability).alias("is_secret"))
