"""Find benchmark passages in training documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import broadcast_if_bounded, stored
from cardwatch.llm.word_hashes import WordHasher, run_hashes
from cardwatch.session import ship_package


def winnowed(words: np.ndarray, span: int, gram: int) -> np.ndarray:
    """The winnowed fingerprints of a text: its smallest ``gram``-word hash in each sliding window.

    A window holds as many grams as ``span`` words have, so two texts that share
    ``span`` consecutive words share a fingerprint.
    """
    grams = run_hashes(words, gram)
    window = span - gram + 1
    if len(grams) < window:
        return np.empty(0, np.uint64)
    return np.unique(np.lib.stride_tricks.sliding_window_view(grams, window).min(axis=1))


def _text_fingerprints(texts: list[str | None], span: int, gram: int, short: list[int]) -> pa.Array:
    """Per text: winnowed fingerprints, and the hashes of its runs of each length in ``short``."""
    hasher, found = WordHasher(), []
    for text in texts:
        words = hasher.words(text)
        parts = [winnowed(words, span, gram), *(np.unique(run_hashes(words, n)) for n in short)]
        found.append(np.concatenate(parts).view(np.int64))
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.empty(0, np.int64)])))


def _item_fingerprints(items: DataFrame, span: int, gram: int) -> DataFrame:
    """``(item_id, n_words, fingerprint)`` of the benchmark; an item shorter than ``span`` has one, its whole run."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, lengths, prints = [], [], []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = hasher.words(text)
                own = winnowed(words, span, gram) if len(words) >= span else run_hashes(words, len(words)) if len(words) else []
                ids += [item] * len(own)
                lengths += [len(words)] * len(own)
                prints += [int(x) for x in np.asarray(own, np.uint64).view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(prints, pa.int64())], ["item_id", "n_words", "fingerprint"]
            )

    return items.mapInArrow(rows, "item_id bigint, n_words bigint, fingerprint bigint")


def _extended(span: int):
    """For documents with candidate items: which words lie in an occurrence of an item's window."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, windows = WordHasher(), {}
        for batch in batches:
            counts, hits, matched = [], [], []
            for text, candidates in zip(batch["text"].to_pylist(), batch["_items"].to_pylist(), strict=True):
                words = hasher.words(text)
                hit, items, runs = np.zeros(len(words) + 1, np.int32), set(), {}
                for item in candidates or []:
                    if (key := item["text"]) not in windows:
                        if len(windows) > 10_000:
                            windows.clear()
                        own = hasher.words(key)
                        windows[key] = (width := min(span, len(own)), np.unique(run_hashes(own, width)))
                    width, own = windows[key]
                    if width not in runs:
                        runs[width] = run_hashes(words, width)
                    at = np.flatnonzero(np.isin(runs[width], own))
                    if len(at):
                        items.add(item["item_id"])
                        np.add.at(hit, at, 1)
                        np.add.at(hit, at + width, -1)
                counts.append(len(words))
                hits.append(int((np.cumsum(hit)[:-1] > 0).sum()))
                matched.append(sorted(items))
            columns = [*(batch[c] for c in batch.schema.names if c != "_items"), pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(matched, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*(c for c in batch.schema.names if c != "_items"), "n_words", "n_hit", "item_ids"])

    return rows


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``item_ids`` (ascending): what they share with ``benchmark (item_id, text)``.

    Words are runs of digits, letters a-z (A-Z lower-cased) and non-ASCII
    characters. An item's windows are its runs of ``span`` words, or the whole
    item if shorter; a document word in any occurrence of a window is hit.

    Winnowing finds the candidates: both sides keep the smallest hash of ``gram``
    words per sliding window and are joined on it, which no shared ``span`` words
    can escape. Each candidate document is then extended word by word over its
    candidate items, so a shared fingerprint alone counts for nothing.

    NULL and empty texts have no words. Items without id or words match nothing;
    items with the same id count once. Rows with the same doc_id, or none, are
    judged each by its own text. Columns of ``docs`` named like a result are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "n_hit", "item_ids", "_items")
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("bigint"), "text").distinct()
    marks = stored(_item_fingerprints(items, span, gram), "item_fingerprints")
    short = sorted(r[0] for r in marks.where(F.col("n_words") < span).select("n_words").distinct().collect())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _text_fingerprints(batch["text"].to_pylist(), span, gram, short)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprints"])

    spans = docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprints array<bigint>")
    known = broadcast_if_bounded(marks.select("item_id", "fingerprint"), F.lit(16))
    pairs = spans.select("doc_id", F.explode("fingerprints").alias("fingerprint")).join(known, "fingerprint").select("doc_id", "item_id").distinct()
    candidates = pairs.join(items, "item_id").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("item_id", "text")).alias("_items"))
    joined = docs.join(candidates, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(_extended(span), f"{schema}, n_words bigint, n_hit bigint, item_ids array<bigint>")
