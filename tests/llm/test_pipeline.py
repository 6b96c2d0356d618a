"""The corpus pipeline on clashing column names and on empty tables."""

import os
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR names no tokenizer files", allow_module_level=True)


def test_filtering_stages_keep_columns_with_clashing_names(spark, small_tables):
    clashing = ["n_words", "_row", "kept", "_lines", "N_HIT", "column_0"]
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    wide = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in clashing})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, wide, small_tables)
        assert kept.columns == wide.columns, name
        rows = kept.select("doc_id", *clashing).collect()
        assert rows and all(row[column] == f"{column}{row.doc_id}" for row in rows for column in clashing), name


def test_empty_tables_give_no_pieces(spark, small_tables):
    empty = tempfile.mkdtemp(prefix="cardwatch-test-")
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_tables}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_pieces_hold_every_token_of_each_kept_document_once(spark, small_tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    pieces = corpus_pipeline.packing(spark, docs, small_tables).select("doc_id", "start", "ids").collect()
    ids = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids[piece.doc_id] = ids.get(piece.doc_id, b"") + bytes(piece.ids)
    expected = {
        r.doc_id: zlib.crc32(b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, corpus_pipeline.END_ID]))
        for r in docs.select("doc_id", "text").collect()
    }
    assert {doc: zlib.crc32(data) for doc, data in ids.items()} == expected
