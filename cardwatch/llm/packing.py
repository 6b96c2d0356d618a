"""Pack tokenized documents into training sequences with little padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.cutting_stock import patterns
from cardwatch.llm.tables import number_rows, stored
from cardwatch.llm.tokens import binary_rows, shared_encoder, with_end
from cardwatch.session import ship_package


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``docs (doc_id, text)`` as pieces of at most ``capacity`` token ids.

    Columns: doc_id, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). Every document ends
    with ``end_id``; a NULL or empty text is one piece of that id.
    """
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            first = 0
            for ids, counts in encoder.encode(batch["text"]):
                ids, ends = with_end(ids, counts, end_id)
                totals = counts + 1
                cuts = -(-totals // capacity)
                doc = np.repeat(np.arange(len(totals)), cuts)
                start = capacity * (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts))
                length = np.minimum(capacity, totals[doc] - start)
                columns = [batch["doc_id"].take(pa.array(first + doc)), *(pa.array(x, pa.int64()) for x in (start, length, totals[doc])), binary_rows(ids, np.cumsum(length))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])
                first += len(counts)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary")


def size_steps(capacity: int, per_octave: int = 16) -> list[int]:
    """Lengths that pieces are planned as: every length up to 2 x ``per_octave``, then ever wider steps."""
    steps, step = [], 1
    while not steps or steps[-1] < capacity:
        last = steps[-1] if steps else 0
        if last >= 2 * per_octave * step:
            step *= 2
        steps.append(min(capacity, last + step))
    return steps


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` (gapless from 0) and ``offset`` (tokens before the piece in its sequence).

    Column generation on the histogram of lengths chooses patterns of piece sizes
    that fill a sequence, and how often to use each. Pieces are ranked within
    their size, and ranks are handed out to the patterns in order. Only the
    histogram, whose size ``capacity`` bounds, reaches the driver.

    ``pieces`` needs ``length`` from 1 to ``capacity``; other columns pass through.
    An empty table gives no rows.
    """
    spark, steps = pieces.sparkSession, size_steps(capacity)
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    step = F.element_at(F.filter(F.array(*map(F.lit, steps)), lambda s: s >= F.col("length")), 1)
    sized = stored(pieces.select("_piece", "length").withColumn("_size", step), "sizes")
    histogram = sorted((r["_size"], r["count"]) for r in sized.groupBy("_size").count().collect())

    sizes = [s for s, _ in histogram]
    plan, ranked, sequence = [], dict.fromkeys(sizes, 0), 0
    for pattern, times in patterns(sizes, [n for _, n in histogram], capacity):
        for size, each in zip(sizes, pattern, strict=True):
            if each:
                plan.append((size, ranked[size], ranked[size] + each * times, each, sequence))
                ranked[size] += each * times
        sequence += times
    # as many rows as patterns have sizes
    slots = spark.createDataFrame(plan, "_slot_size int, _from bigint, _to bigint, _each bigint, _first bigint")

    numbered = number_rows(sized, "_size", ["_piece"], "_rank")
    fits = (F.col("_size") == F.col("_slot_size")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = numbered.join(F.broadcast(slots), fits).withColumn("sequence_id", F.col("_first") + F.expr("(_rank - _from) div _each"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.select("_piece", "sequence_id", (F.sum("length").over(before) - F.col("length")).alias("offset"))
    return pieces.join(placed, "_piece").drop("_piece")
