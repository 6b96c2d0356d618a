"""From raw documents to packed training sequences, one written table per stage.

Run with ``run(spark, tables_dir)`` over a folder that has ``documents``,
``labels`` and ``benchmark``; TOKENIZER_DIR names the folder of tokenizer files.

Every stage but the last returns the columns of ``documents`` unchanged, whatever
their names, except for the ``text`` and ``n_chars`` that line dedup rewrites. Documents
with a NULL or empty text fail the quality rules. Repeated rows are near-duplicates of
each other. An empty table gives empty results.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontaminate import benchmark_overlap
from cardwatch.llm.line_dedup import drop_site_boilerplate
from cardwatch.llm.packing import pack_pieces, token_pieces
from cardwatch.llm.quality import judge_quality, quality_features
from cardwatch.llm.simhash import one_of_each_group
from cardwatch.llm.tables import stored

END_ID = 2
SEQUENCE_TOKENS = 4096
READ = ("doc_id", "source", "lang", "text", "n_chars")  # the columns that stages look at


def _filtered(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` keeps, with the columns of ``docs``.

    Columns that no stage reads have neutral names meanwhile, so that they can't clash
    with those that operators add.
    """
    names = [name if name in READ else f"column_{i}" for i, name in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(names).toDF(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules calibrated on ``labels``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _filtered(docs, lambda rows: judge_quality(quality_features(rows), labels).where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats over its pages."""
    return _filtered(docs, lambda rows: drop_site_boilerplate(rows, language="lang").withColumn("n_chars", F.char_length("text").cast("bigint")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _filtered(docs, lambda rows: one_of_each_group(rows, shingle_words=3, max_bits=3))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _filtered(docs, lambda rows: benchmark_overlap(rows, benchmark).where("n_hit = 0"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences: one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(docs, tokenizer, END_ID, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
