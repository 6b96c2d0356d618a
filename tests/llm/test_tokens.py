"""Token files and packing give back exactly what the tokenizer says."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardwatch.llm import tokens
from cardwatch.llm.cutting_stock import patterns
from cardwatch.llm.packing import pack_pieces, token_pieces
from cardwatch.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files

SCHEMA = "doc_id bigint, text string"
ODD = ["Plain words, and more. It's 3.5% (of 10)!\nNext line", None, "", "   three  spaces   ", "tab\t \tand \n \n lines ", "nul\0byte", "é́ ünï   code  x", " lead", "a<|endoftext|>b", "no-space/" * 500, "x y " * 5000]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name, text):
    return Tokenizer.from_file(_file(name)).encode(text or "", add_special_tokens=False).ids + [2]


def test_ids_of_every_length_survive():
    ids = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7, 9], np.uint32)
    ends = np.array([0, 4, 5, 9])
    assert unpack_ids(*pack_ids(ids, ends), np.diff(ends, prepend=0)).tolist() == ids.tolist()


def test_token_files_round_trip(spark, tmp_path):
    docs = list(enumerate(ODD, 10)) + [(None, "no id"), (12, "again")]
    write_token_files(spark.createDataFrame(docs[::-1], SCHEMA), str(tmp_path / "ids"), _file("byte_bpe_50k.json"), 2)
    rows = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id or 0 for r in rows] == sorted(i or 0 for i, _ in docs)
    start = 0
    for row in rows:
        assert row.start == start and row.n_tokens * 4 == len(row.ids)
        start += row.n_tokens
    found = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert found == sorted((i or 0, _ids("byte_bpe_50k.json", t)) for i, t in docs)


def test_token_files_of_an_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "ids"), _file("byte_bpe_50k.json"), 2)
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packed_pieces_hold_every_id_once(spark, capacity):
    docs = list(enumerate(ODD))
    rows = pack_pieces(token_pieces(spark.createDataFrame(docs, SCHEMA), _file("word_bpe_49k.json"), 2, capacity), capacity).collect()
    for i, text in docs:
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == _ids("word_bpe_49k.json", text)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sorted(sequences) == list(range(len(sequences))) and max(sequences.values()) <= capacity


def test_packing_an_empty_table(spark):
    assert pack_pieces(token_pieces(spark.createDataFrame([], SCHEMA), _file("word_bpe_49k.json"), 2, 64), 64).count() == 0


def test_patterns_hold_all_pieces_with_little_waste():
    sizes, demand = [3, 7, 20, 33, 50, 64], [400, 310, 120, 90, 70, 11]
    plan = patterns(sizes, demand, 64)
    assert all(sum(p[i] * n for p, n in plan) == d for i, d in enumerate(demand))
    assert all(np.dot(p, sizes) <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.06 * np.dot(sizes, demand) / 64 + 12


def test_encoder_gives_the_ids_of_the_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 3)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["one word, one word", None, "", "tab\t \tgap and  two spaces", "nul\0 inside", "Ünï cödé 漢字. it's", "one word, one word", " "]
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    found = []
    for ids, counts in tokens.TextEncoder(path).encode(pa.array(texts)):
        found += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == expected
