"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.tables import broadcast_if_bounded, stored
from cardwatch.operators.joins import shuffled
from cardwatch.session import ship_package

BITS = 64
_CHUNK = 1 << 16  # shingles whose bits are held in memory at once


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; 0 without words.

    Words are what white space separates, A-Z lower-cased. A text of fewer words
    than a shingle is one shingle. A bit is set if over half of the shingles'
    XXH64 hashes (seed 42) have it set; a repeated shingle counts each time.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(width)), strict=False)
    hashes = np.frombuffer(b"".join(xxhash.xxh64_digest(b" ".join(s), 42) for s in shingles), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i : i + _CHUNK], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), _CHUNK))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint bigint)``, one row per row of ``docs``."""
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, "doc_id bigint, fingerprint bigint")


def near_links(prints: DataFrame, max_bits: int = 3, segments: int = 16) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    Pigeonring filtering: cut the ring of 64 bits into ``segments``. If two values
    differ in at most ``max_bits`` bits, then from some segment on, every chain of
    consecutive segments stays within its proportional share of the differences
    (chain length x max_bits / segments). The longest chain whose share is below one
    bit must match exactly. The longest whose share is below two goes on from it with
    at most one difference, so one half of what it adds matches too. Values are joined
    on the exact chain and either half; longer chains are checked on the joined rows
    before the full distance. No pair is lost.
    """
    if not 0 < max_bits < segments or BITS % segments:
        raise ValueError("segments must divide 64 and exceed max_bits")
    width = BITS // segments

    def chain_bits(allowed: int) -> int:
        """Bits in the longest chain whose share of differences is below ``allowed`` + 1."""
        return width * min(segments, -(-segments * (allowed + 1) // max_bits) - 1)

    def turned(start: int) -> Column:
        value, bits = F.col("fingerprint"), start * width
        return value if not bits else F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, BITS - bits))

    def first_bits(count: int) -> int:
        return (1 << BITS) - (1 << BITS - count)

    exact, more = chain_bits(0), chain_bits(1)
    middle = (exact + more) // 2
    halves = [first_bits(middle), first_bits(exact) | first_bits(more) ^ first_bits(middle)]
    masks = [F.lit(mask - (1 << BITS)) for mask in halves]  # as signed integers; the first bit is always set
    keys = [
        F.struct(F.lit(2 * s + half).alias("part"), turned(s).alias("ring"), turned(s).bitwiseAND(mask).alias("head"))
        for s in range(segments)
        for half, mask in enumerate(masks)
    ]
    chains = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    a, b = chains.alias("a"), chains.alias("b")
    differing = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    within = F.col("a.fingerprint") < F.col("b.fingerprint")
    for allowed in range(1, max_bits + 1):
        rest = BITS - chain_bits(allowed)
        within &= F.bit_count(F.shiftrightunsigned(differing, rest) if rest else differing) <= allowed
    same_head = (F.col("a.part") == F.col("b.part")) & (F.col("a.head") == F.col("b.head"))
    return a.join(shuffled(b), same_head & within).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint bigint, component_id)``, one row per row of ``docs (doc_id, text)``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id that links reach. Texts without
    words (NULL, empty, blank) share fingerprint 0 and are linked like any other.
    Rows without a doc_id get a component but never name one; a component of such
    rows alone has a NULL id. Repeated rows stay repeated.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    linked = connected_components(near_links(classes, max_bits))
    rooted = classes.join(shuffled(linked), classes["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = stored(rooted.join(shuffled(named), "root").select("fingerprint", "component_id"), "members")
    return prints.join(shuffled(members), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the first as the table is stored.

    Rows are told apart by position, so missing and repeated doc_ids are no matter.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    extra = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")), "extra")
    # a broadcast row number takes about 64 bytes in the table it is looked up in
    return rows.join(broadcast_if_bounded(extra, F.lit(64)), "_row", "left_anti").drop("_row")
