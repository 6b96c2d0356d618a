"""Pack whole documents into as few training sequences as possible, by a grouping genetic algorithm."""

from __future__ import annotations

import random
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored
from cardwatch.llm.tokens import binary_rows, shared_encoder, with_end
from cardwatch.session import ship_package

Packing = list[tuple[int, tuple[int, ...]]]  # per sequence: tokens in it, and its pieces by their place in the list of sizes


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``docs (doc_id, text)`` as token ids; only documents over ``capacity`` ids are cut, the odd part first.

    Columns: doc_id, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). Every document ends with ``end_id``; a
    NULL or empty text is one piece of that id.
    """
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            before = 0
            for ids, counts in encoder.encode(batch["text"]):
                ids, ends = with_end(ids, counts, end_id)
                cuts = -(-(counts + 1) // capacity)
                doc = np.repeat(np.arange(len(counts)), cuts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                odd = (counts + 1 - (cuts - 1) * capacity)[doc]
                length = np.where(piece == 0, odd, capacity)
                start = np.where(piece == 0, 0, odd + (piece - 1) * capacity)
                columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), binary_rows(ids, np.cumsum(length))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(before + doc)), *columns], ["doc_id", "piece", "start", "length", "ids"])
                before += len(counts)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def fewest_sequences(sizes: list[int], capacity: int) -> int:
    """No packing needs fewer sequences than this (Martello and Toth's second bound).

    For any limit up to half the capacity: pieces over the rest of it are alone, pieces over half need a
    sequence each, and what the others hold beyond the room left there needs more.
    """
    size = np.sort(np.array(sizes, np.int64))
    total, n = np.concatenate([[0], np.cumsum(size)]), len(size)
    half = np.searchsorted(size, capacity // 2, "right")
    limits = np.unique(np.append(size[:half], 0))
    small, large = np.searchsorted(size, limits, "left"), np.searchsorted(size, capacity - limits, "right")
    room = (large - half) * capacity - (total[large] - total[half])
    beyond = np.maximum(0, total[half] - total[np.minimum(small, half)] - room)
    return int((n - half + -(-beyond // capacity)).max())


def best_fit(packing: Packing, loose: list[int], sizes: list[int], capacity: int) -> Packing:
    """``packing`` with each of the ``loose`` pieces, in order, put where it leaves least room."""
    packed = list(packing)
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some sequence has room for exactly r
    for at, (filled, _) in enumerate(packed):
        if filled < capacity:
            by_room.setdefault(capacity - filled, []).append(at)
            rooms |= 1 << (capacity - filled)
    for piece in loose:
        size = sizes[piece]
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            packed[at] = (packed[at][0] + size, (*packed[at][1], piece))
        else:
            at, room = len(packed), capacity
            packed.append((size, (piece,)))
        if room > size:
            by_room.setdefault(room - size, []).append(at)
            rooms |= 1 << (room - size)
    return packed


def _swap_in(packing: Packing, loose: list[int], sizes: list[int], capacity: int) -> tuple[Packing, list[int]]:
    """``packing`` and ``loose`` after larger loose pieces took the place of smaller ones, wherever there is room for that."""
    waiting = sorted((sizes[i], i) for i in loose)
    packed = []
    for filled, own in packing:
        for piece in own if filled < capacity else ():
            size = sizes[piece]
            at = bisect_right(waiting, (size + capacity - filled, len(sizes))) - 1
            if at >= 0 and waiting[at][0] > size:
                larger, new = waiting.pop(at)
                insort(waiting, (size, piece))
                filled, own = filled + larger - size, (*(i for i in own if i != piece), new)
                break
        packed.append((filled, own))
    return packed, [i for _, i in waiting]


def _rank(packing: Packing) -> tuple[int, int]:
    """Fewer sequences first, then those with fuller and emptier ones rather than even ones."""
    return len(packing), -sum(filled * filled for filled, _ in packing)


def _longest_first(pieces: list[int], sizes: list[int], rng: random.Random, noise: float) -> list[int]:
    return sorted(pieces, key=lambda i: -sizes[i] * (1 - noise * rng.random()))


def cross(one: Packing, other: Packing, sizes: list[int], capacity: int, rng: random.Random) -> Packing:
    """A packing with some of the fullest sequences of ``other`` whole, and what these leave of ``one``.

    Sequences of ``one`` that share a piece with them are taken apart, and so are a
    few that have most room. Their other pieces take the place of smaller ones where
    that fills a sequence better, and what is left is put back by best fit.
    """
    fullest = sorted(other, reverse=True)[: len(other) // 2 + 1]
    taken = rng.sample(fullest, rng.randint(1, len(fullest) // 5 + 1))
    there = {piece for _, pieces in taken for piece in pieces}
    kept = sorted((s for s in one if there.isdisjoint(s[1])), reverse=True)
    apart = [s for s in one if not there.isdisjoint(s[1])] + [kept.pop() for _ in range(min(len(kept), rng.randint(1, 4)))]
    loose = [piece for _, pieces in apart for piece in pieces if piece not in there]
    kept, loose = _swap_in(kept, loose, sizes, capacity)
    return best_fit(taken + kept, _longest_first(loose, sizes, rng, 0.1), sizes, capacity)


def evolve(population: list[Packing], sizes: list[int], capacity: int, rng: random.Random, births: int, members: int = 8) -> list[Packing]:
    """The population after ``births`` crossings, best first; ends early with a packing that is proved best.

    Sequences that every member has, filled to the last token, stay as they are: the others are evolved.
    """
    shared = set.intersection(*({s for s in p if s[0] == capacity} for p in population)) if population else set()
    settled = {piece for _, pieces in shared for piece in pieces}
    pieces = [i for i in range(len(sizes)) if i not in settled]
    fewest = fewest_sequences(sizes, capacity) - len(shared)
    population = [[s for s in p if s not in shared] for p in population]
    while len(population) < members and not any(len(p) == fewest for p in population):
        population.append(best_fit([], _longest_first(pieces, sizes, rng, 0.3 if population else 0), sizes, capacity))
    ranked = sorted((_rank(p), n, p) for n, p in enumerate(population))
    for n in range(births):
        if ranked[0][0][0] == fewest:
            break
        one, other = (min(rng.sample(ranked, 2))[2] for _ in range(2))
        child = cross(one, other, sizes, capacity, rng)
        rank = _rank(child)
        if rank < ranked[-1][0] and all(rank != m[0] for m in ranked):
            ranked = sorted([*ranked[: members - 1], (rank, len(population) + n, child)])
    return [[*shared, *p] for *_, p in ranked]


def _numbered(packing: Packing, pieces: int) -> list[int]:
    """Each piece's sequence number; the sequence with most room comes last."""
    numbers = [0] * pieces
    for n, (_, own) in enumerate(sorted(packing, reverse=True)):
        for piece in own:
            numbers[piece] = n
    return numbers


def _packing(numbers: list[int], sizes: list[int]) -> Packing:
    found: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
    for piece, n in enumerate(numbers):
        found[n].append(piece)
    return [(sum(sizes[i] for i in own), tuple(own)) for own in found]


def _evolved(islands: DataFrame, capacity: int, births: int, epoch: int) -> DataFrame:
    """Each row's ``plans`` (sequence numbers by piece, best first) after ``births`` crossings.

    ``used`` sequences are in the best, ``fewest`` in any, and ``better`` says whether it beats those before.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                block, island, sizes, plans = (one[name][0].as_py() for name in ("block", "island", "sizes", "plans"))
                before = [_packing(p, sizes) for p in plans]
                found = evolve(before, sizes, capacity, random.Random(f"{block} {island} {epoch}"), births)
                better = not before or _rank(found[0]) < min(map(_rank, before))
                made = pa.array([[_numbered(p, len(sizes)) for p in found]], pa.list_(pa.list_(pa.int32())))
                figures = (pa.array([n], pa.int32()) for n in (len(found[0]), fewest_sequences(sizes, capacity)))
                yield pa.RecordBatch.from_arrays([*(one[name] for name in ("block", "island", "sizes")), made, *figures, pa.array([better])], ["block", "island", "sizes", "plans", "used", "fewest", "better"])

    schema = "block bigint, island int, sizes array<int>, plans array<array<int>>, used int, fewest int, better boolean"
    return islands.select("block", "island", "sizes", "plans").mapInArrow(rows, schema)


def _pack_blocks(pieces: DataFrame, blocks: int, capacity: int, islands: int, epochs: int, births: int) -> DataFrame:
    """``(_piece, _size, block, number, last)``: each block of the pieces packed apart from the others."""
    members = F.array_sort(F.collect_list(F.struct("_piece", "_size")))
    dealt = stored(pieces.groupBy(F.pmod(F.xxhash64("_piece"), F.lit(blocks)).alias("block")).agg(members.alias("members")), "blocks")
    best = F.get("plans", F.lit(0))
    start = dealt.select("block", F.lit(0).alias("island"), F.col("members._size").alias("sizes"), F.array().cast("array<array<int>>").alias("plans"))
    found = stored(_evolved(start.repartition("block"), capacity, 0, 0), "packings")
    chosen = found.select("block", "used", best.alias("plan"))

    ring, whole = Window.partitionBy("block").orderBy("island"), Window.partitionBy("block")
    rest = found.where("used > fewest").drop("island").withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
    for epoch in range(1, epochs + 1):
        if rest.isEmpty():
            break
        rest = stored(_evolved(rest.repartition("block", "island"), capacity, births, epoch), "packings")
        chosen = chosen.union(rest.select("block", "used", best))
        newcomer = F.coalesce(F.lag(best).over(ring), F.max_by(best, "island").over(whole))
        goes_on = (F.min("used").over(whole) > F.col("fewest")) & F.max("better").over(whole)
        rest = rest.withColumns({"plans": F.concat(F.array(newcomer), "plans"), "goes_on": goes_on}).where("goes_on")

    plans = chosen.groupBy("block").agg(F.min_by("plan", "used").alias("plan"))
    placed = dealt.join(plans, "block").select("block", F.array_max("plan").alias("_last"), F.inline(F.arrays_zip("members", "plan")))
    return placed.select("members.*", "block", F.col("plan").alias("number"), (F.col("plan") == F.col("_last")).alias("last"))


def pack_documents(pieces: DataFrame, capacity: int, islands: int = 4, epochs: int = 4, births: int = 60, block_pieces: int = 8192) -> DataFrame:
    """``pieces`` with ``sequence_id`` (any numbers) and ``offset`` (tokens before the piece in its sequence).

    Pieces are dealt by hash into blocks of about ``block_pieces``, packed apart from each other. Longest
    first, best fit often needs no more sequences than the lengths must have. Where it
    does, several islands go on from there, each with a population of its own;
    between epochs the best packing of each island moves to the next one, until no island finds a better one.
    The sequences with most room, one a block, are then taken apart and packed together in the same way.

    ``pieces`` needs ``length`` from 1 to ``capacity``; other columns pass through. An empty table gives no rows.
    """
    ship_package(pieces.sparkSession)
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    left, parts, blocks = pieces.select("_piece", F.col("length").cast("int").alias("_size")), [], None
    while blocks != 1:
        needed = -(-left.count() // block_pieces)
        blocks = max(1, needed if blocks is None else min(needed, blocks // 2))
        packed = stored(_pack_blocks(left, blocks, capacity, islands, epochs, births), "packed")
        number = (F.lit(len(parts)) * (1 << 59) + F.col("block") * (1 << 24) + F.col("number")).alias("sequence_id")
        parts.append(packed.where(~F.col("last") | (F.lit(blocks) == 1)).select("_piece", "_size", number))
        left = packed.where("last").select("_piece", "_size")

    before = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = reduce(DataFrame.union, parts).select("_piece", "sequence_id", (F.sum("_size").over(before) - F.col("_size")).alias("offset"))
    return pieces.join(placed, "_piece").drop("_piece")
