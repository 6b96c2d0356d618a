"""Token ids of a corpus on disk: frequency-ranked, one to four bytes each, lengths kept apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored
from cardwatch.llm.tokens import binary_rows, joined_rows, shared_encoder, with_end
from cardwatch.session import ship_package

# Bytes of the four ids that a control byte describes, two bits each, low bits first.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_ids(ids: np.ndarray, ends: np.ndarray) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """``(control, data)`` of rows of ids that end at ``ends``: two bits per id for its length, and its low bytes."""
    ids, counts = np.ascontiguousarray(ids, "<u4"), np.diff(ends, prepend=0)
    lengths = 1 + (ids > 0xFF).astype(np.uint8) + (ids > 0xFFFF) + (ids > 0xFFFFFF)
    groups = -(-counts // 4)  # every row starts a control byte of its own
    codes = np.zeros(4 * groups.sum(), np.uint8)
    codes[np.arange(len(ids)) + np.repeat(4 * (np.cumsum(groups) - groups) - (ends - counts), counts)] = lengths - 1
    control = (codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)).astype(np.uint8)
    data = ids.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return binary_rows(control, np.cumsum(groups)), binary_rows(data, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[ends])


def unpack_ids(control: pa.BinaryArray, data: pa.BinaryArray, counts: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack_ids` wrote, all rows joined; ``counts`` are the rows' numbers of ids."""
    codes, _ = joined_rows(control)
    groups = -(-counts // 4)
    used = np.arange(counts.sum()) + np.repeat(4 * (np.cumsum(groups) - groups) - (np.cumsum(counts) - counts), counts)
    lengths = _LENGTHS[codes].reshape(-1)[used]
    raw = np.concatenate([joined_rows(data)[0], np.zeros(3, np.uint8)])
    at = np.cumsum(lengths) - lengths
    words = np.empty((len(at), 4), np.uint8)
    for i in range(4):
        words[:, i] = raw[at + i]
    return words.view("<u4").reshape(-1) & _MASKS[lengths]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs (doc_id, text)`` and write their ids to the folder ``path``, in ascending doc_id order.

    ``path/ranks`` maps ranks to ids: the most frequent id of the corpus has rank
    0 and so takes one byte. ``path/documents/part=N`` has ascending ranges of
    doc_ids for ascending N, one row per document: doc_id, ``start`` (ids of all documents before it), ``n_tokens``, and its ranks as
    control and data bytes. Every document ends with ``end_id``; a NULL or empty
    text has that id alone. Rows without doc_id come first, repeated ids stay
    beside each other in order of their texts' hashes.
    """
    ship_package(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = shared_encoder(tokenizer), 0
        for batch in batches:
            first = 0
            for ids, counts in encoder.encode(batch["text"]):
                ids, ends = with_end(ids, counts, end_id)
                starts = before + ends - counts - 1
                before += len(ids)
                columns = [batch["doc_id"].slice(first, len(counts)), *(pa.array(x, pa.int64()) for x in (starts, counts + 1)), binary_rows(ids, ends)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                first += len(counts)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    raw = stored(ordered.mapInArrow(encoded, "doc_id bigint, start bigint, n_tokens bigint, ids binary").withColumn("part", F.spark_partition_id()), "token_ids")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(joined_rows(batch["ids"])[0].view("<u4"))
            if len(own) > len(total):
                own, total = total, own
            total[: len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "uses"])

    # as many rows as the tokenizer has ids, whatever the size of the corpus
    uses = raw.select("ids").mapInArrow(counted, "id bigint, uses bigint").groupBy("id").agg(F.sum("uses").alias("uses"))
    by_use = sorted(uses.collect(), key=lambda r: (-r["uses"], r["id"]))
    ids = [r["id"] for r in by_use]
    spark = docs.sparkSession
    spark.createDataFrame([(ids,)], "ids array<bigint>").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max(ids, default=0) + 1, np.uint32)
    rank[ids] = np.arange(len(ids), dtype=np.uint32)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = joined_rows(batch["ids"])
            columns = [batch["doc_id"], batch["start"], batch["n_tokens"], *pack_ids(rank[ids.view("<u4")], ends // 4), batch["part"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "control", "data", "part"])

    # one row per range of doc_ids, however many documents there are
    tokens = raw.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
    parts = tokens.select("part", (F.sum("_tokens").over(Window.orderBy("part")) - F.col("_tokens")).alias("_before"))
    placed = raw.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("_before"))
    files = placed.select("doc_id", "start", "n_tokens", "ids", "part").mapInArrow(packed, "doc_id bigint, start bigint, n_tokens bigint, control binary, data binary, part int")
    files.write.partitionBy("part").option("compression", "zstd").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from the files of :func:`write_token_files`; ids are little-endian unsigned 32-bit."""
    ship_package(spark)
    ids = np.array(spark.read.parquet(f"{path}/ranks").first()["ids"], np.uint32)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["n_tokens"].to_numpy()
            found = ids[unpack_ids(batch["control"], batch["data"], counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], binary_rows(found, np.cumsum(counts))], ["doc_id", "start", "n_tokens", "ids"])

    stored_columns = "doc_id bigint, start bigint, n_tokens bigint, control binary, data binary"  # a folder without documents has no schema
    return spark.read.schema(stored_columns).parquet(f"{path}/documents").mapInArrow(rows, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
