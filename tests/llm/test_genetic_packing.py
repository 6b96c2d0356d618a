"""Packing whole documents: every id once, and as few sequences as can be."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm.genetic_packing import best_fit, cross, document_pieces, evolve, fewest_sequences, pack_documents

SCHEMA = "doc_id bigint, text string"


def _fewest_by_trying_all(sizes, capacity):
    best = len(sizes)

    def place(left, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= left[0]}.values():
            place(left[1:], [r - left[0] * (i == j) for j, r in enumerate(rooms)])
        place(left[1:], [*rooms, capacity - left[0]])

    place(sorted(sizes, reverse=True), [])
    return best


def _check(packing, sizes, capacity):
    assert sorted(i for _, own in packing for i in own) == list(range(len(sizes)))
    assert all(0 < filled == sum(sizes[i] for i in own) <= capacity for filled, own in packing)


def test_small_packings_are_best():
    rng = random.Random(1)
    for _ in range(150):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        fewest = _fewest_by_trying_all(sizes, 20)
        found = evolve([], sizes, 20, rng, 40)[0]
        _check(found, sizes, 20)
        assert fewest_sequences(sizes, 20) <= fewest == len(found)


def test_generations_improve_on_best_fit():
    rng = random.Random(2)
    sizes = []
    for _ in range(40):  # forty sequences that three pieces fill to the last token
        one = rng.randint(380, 490)
        two = rng.randint(260, (1000 - one) // 2 + 20)
        sizes += [one, two, 1000 - one - two]
    first = best_fit([], sorted(range(len(sizes)), key=lambda i: -sizes[i]), sizes, 1000)
    found = evolve([], sizes, 1000, rng, 1500)[0]
    _check(found, sizes, 1000)
    assert fewest_sequences(sizes, 1000) == 40 <= len(found) < len(first)


def test_crossing_keeps_every_piece_once():
    rng = random.Random(3)
    sizes = [rng.randint(1, 60) for _ in range(200)]
    one, other = (best_fit([], rng.sample(range(200), 200), sizes, 64) for _ in range(2))
    for _ in range(50):
        _check(cross(one, other, sizes, 64, rng), sizes, 64)


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_documents_hold_every_id_once(spark, capacity):
    texts = ["Plain words, and more.", None, "", "x y " * 3000, " lead", "no-space/" * 500, "again", "again", *(f"Page {i} " * (i % 23) for i in range(300))]
    docs = [*enumerate(texts), (None, "no id"), (4, " lead")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = document_pieces(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA + ", _piece string"), path, 0, capacity)
    rows = pack_documents(pieces, capacity, islands=2, epochs=2, births=5, block_pieces=100).collect()
    tokenizer, found = Tokenizer.from_file(path), {}
    for r in sorted(rows, key=lambda r: r.piece):
        found.setdefault(r.doc_id, []).append(r)
    for i, text in dict(docs).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = found[i][::2] if i == 4 else found[i]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.length == capacity for r in own[1:])
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity
    assert len(filled) <= 1.03 * sum(filled.values()) / capacity + 12


def test_packing_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_documents(document_pieces(spark.createDataFrame([], SCHEMA), path, 0, 64), 64).count() == 0
