"""Token ids of whole texts, looking each distinct word up once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space as tokenizers define it (Unicode White_Space).
_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CACHED_WORDS = 1_000_000
_SLICE_BYTES = 4 << 20


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file that splits words before it looks for tokens.

    A text is cut before its spaces, and where a mark follows a letter; no token
    spans such a cut. Each distinct piece is encoded once and kept, and the pieces'
    ids are put together. Texts in which a space stands between other white space,
    where a cut could change the ids, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(ids uint32, ids per text)`` for slices of ``texts`` in order; NULL counts as empty."""
        texts = texts.fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + _SLICE_BYTES, "right")))
            yield self._encode(texts.slice(start, end - start))
            start = end

    def _encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.or_(pc.match_substring_regex(texts, f"{_SPACE} {_SPACE}"), pc.match_substring(texts, "\0"))
        spaced = pc.replace_substring(pc.if_else(whole, "", texts), " ", "\0 ")
        cut = pc.split_pattern(pc.replace_substring_regex(spaced, r"([A-Za-z])([.,;:!?#$%&*\n])", "\\1\0\\2"), "\0")
        pieces = cut.values.dictionary_encode()
        ids = self._lookup(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        order, ends = pieces.indices.to_numpy(), cut.offsets.to_numpy() - cut.offsets[0].as_py()
        if pc.any(whole).as_py():  # each such text becomes one further piece, in place of its empty one
            order = order.copy()
            for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
                order[ends[i]] = len(ids)
                ids.append(_as_bytes(self._tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids))
        flat, done = _joined(pa.array(ids, pa.large_binary()).take(pa.array(order)))
        return flat, np.diff(done[ends])

    def _lookup(self, words: list[str]) -> list[bytes]:
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        ids = list(map(self._known.get, words))
        new = [i for i, found in enumerate(ids) if found is None]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            for i, found in zip(part, self._tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False), strict=True):
                self._known[words[i]] = ids[i] = _as_bytes(found.ids)
        return ids


def _joined(pieces: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces in one array, and where each piece starts, with the end of the last."""
    _, offsets, data = pieces.buffers()
    starts = np.frombuffer(offsets, np.int64)[pieces.offset : pieces.offset + len(pieces) + 1] // 4
    return np.frombuffer(data or b"", np.uint32, starts[-1]), starts


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def binary_rows(values: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """One binary value per row: the bytes of ``values`` up to each of ``ends``, without copying row by row."""
    offsets = np.concatenate([[0], ends * values.itemsize]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def joined_rows(rows: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows in one array, and where each row ends."""
    if not len(rows):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    offsets = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset : rows.offset + len(rows) + 1].astype(np.int64)
    return np.frombuffer(rows.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``end_id`` put behind each text's ids; returns the ids and where each text ends."""
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), np.cumsum(counts + 1)


_ENCODERS: dict[str, TextEncoder] = {}


def shared_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, so words stay known from task to task."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
