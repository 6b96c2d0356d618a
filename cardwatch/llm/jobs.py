"""Corpus jobs over a folder of tables: one function ``(spark, tables_dir) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontaminate import benchmark_overlap
from cardwatch.llm.genetic_packing import document_pieces, pack_documents
from cardwatch.llm.html_text import extract_main_text
from cardwatch.llm.line_dedup import drop_site_boilerplate
from cardwatch.llm.packing import pack_pieces, token_pieces
from cardwatch.llm.quality import RULES, judge_quality, quality_features
from cardwatch.llm.shards import kd_shards, text_place
from cardwatch.llm.simhash import near_duplicates
from cardwatch.llm.token_files import read_token_files, write_token_files
from cardwatch.llm.warc import header_value, read_archive, sha1_base32, write_archive
from cardwatch.llm.whitening import whitened_components
from cardwatch.session import work_root

END_ID = 2
SEQUENCE_TOKENS = 4096
SHARDS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _utf8(text: str) -> Column:
    """The text's bytes; empty for NULL."""
    return F.coalesce(F.encode(text, "UTF-8"), F.lit(b""))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every captured page, read the archive back, and list its records with their digests."""
    path = work_root(spark, "archive")
    pages = _table(spark, tables_dir, "pages")
    write_archive(pages.select(F.col("page_id").alias("record_id"), "url", _utf8("html").alias("payload")), path)
    return read_archive(spark, path).select(
        F.col("record_id").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        header_value("WARC-Type").alias("record_type"),
        F.regexp_extract(header_value("WARC-Refers-To"), r"record:(-?\d+)", 1).cast("bigint").alias("refers_to"),
    )


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines their source repeats over its pages, and how many lines went."""
    return drop_site_boilerplate(_table(spark, tables_dir, "documents"), language="lang").select("doc_id", "source", "n_lines", "n_dropped", "text")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document also stand in benchmark items, and in which."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return benchmark_overlap(docs, _table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes, close in source, language and length."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(_utf8("text")) + 1).cast("bigint").alias("size"), F.crc32(_utf8("text")).alias("text_crc32")
    )
    dimensions = {"source": text_place(F.col("source")), "lang": text_place(F.col("lang")), "length": F.log1p("n_chars"), "age": F.col("doc_id")}
    return kd_shards(docs, dimensions, "size", ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files, read them back, and list where each document lies."""
    path = work_root(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer, END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(_table(spark, tables_dir, "documents"), tokenizer, END_ID, SEQUENCE_TOKENS)
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every captured page."""
    found = extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality figures, and whether it passes the base rules and the calibrated ones."""
    docs = quality_features(_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")).drop("text")
    return judge_quality(docs, _table(spark, tables_dir, "labels")).drop("text_key", "lang", *RULES)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitened_components(_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("bigint"))


def whole_documents_packed(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document lies in as few sequences of 2048 tokens as possible, cut only if it is longer."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = document_pieces(_table(spark, tables_dir, "documents"), tokenizer, 0, 2048)
    return pack_documents(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
