"""Repair conversations so that user and assistant take turns, by the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored
from cardwatch.session import ship_package

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
# Who may speak after whom; "^" is the start of the conversation.
FOLLOWS = {"^": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\v\f\r"
_SEGMENT = 256  # turns searched at once; longer conversations carry their best plans from segment to segment

Plan = tuple[int, str]  # cost, and the edits' initials in order


def _lower_bounds(turns: str, ends: str) -> list[dict[str, int]]:
    """What the turns from each position on cost at least, by the role before them ("-": any).

    Turns that must go, turns of no known speaker, and pairs of neighbours that may
    not follow one another each need an edit of their own. A turn is counted in one pair only.
    """
    bounds = [{last: 0 if last in ends or last == "-" else INSERT for last in "^sua-"}]
    for turn in reversed(turns):
        after, role, cut = bounds[-1], turn.lower(), TRUNCATED * (turn.isupper() or turn == "!")
        if turn == "x":
            bounds.append({last: DELETE + after[last] for last in after})
        elif role not in "sua":
            bounds.append(dict.fromkeys(after, REROLE + cut + after["-"]))
        else:
            bounds.append({last: cut + (after[role] if last == "-" or role in FOLLOWS[last] else REROLE + after["-"]) for last in after})
    return bounds[::-1]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, last: str = "^", ends: str = "^a") -> Plan | None:
    """The cheapest edits, ASCII-least among equals, that take the role ``last`` over ``turns`` to one of ``ends``.

    ``turns`` has a letter per turn: its role's initial (``?`` for other roles), upper-case
    (``!``) if the text is cut off, ``x`` if the turn must go. A depth-first search
    drops a partial plan when its cost and the least that the rest costs exceed the
    best plan found, or when a better plan has reached the same place. What is left when
    the stack is empty is proved best. None if nothing leads to ``ends``.
    """
    bounds = _lower_bounds(turns, ends)
    best: Plan | None = None
    reached: dict[tuple[int, str], Plan] = {}
    stack = [(0, last, 0, "")]
    while stack:
        at, last, cost, edits = stack.pop()
        least = cost + bounds[at][last]
        if best and (least > best[0] or (least == best[0] and edits > best[1][: len(edits)])):
            continue
        if (at, last) in reached and reached[at, last] <= (cost, edits):
            continue
        reached[at, last] = (cost, edits)
        if at == len(turns) and last in ends:
            best = min(best or (cost, edits), (cost, edits))
            continue
        speaks = FOLLOWS[last][-1]
        further = [(at, speaks, cost + INSERT, edits + "I")]
        if at < len(turns):
            turn, role = turns[at], turns[at].lower()
            cut = TRUNCATED * (turn.isupper() or turn == "!")
            further.append((at + 1, last, cost + DELETE, edits + "D"))
            if turn != "x":
                further.append((at + 1, speaks, cost + REROLE + cut, edits + "R"))
                if role in FOLLOWS[last]:
                    further.append((at + 1, role, cost + cut, edits + "K"))
        # the most promising is looked at first
        stack += sorted(further, key=lambda node: (node[2] + bounds[node[0]][node[1]], node[3]), reverse=True)
    return best


def _through(plans: dict[str, Plan], turns: str, ends: str) -> Plan | None:
    """The best of ``plans`` (by the role they end with), each carried on over ``turns``."""
    found = ((plan, cheapest_edits(turns, last, ends)) for last, plan in plans.items())
    return min(((before[0] + more[0], before[1] + more[1]) for before, more in found if more), default=None)


def _plan(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Figures and cheapest edits of one conversation's ``(conv_id, turn, initial, fault, ...)`` rows."""
    plans, turns, faults = {"^": (0, "")}, "", {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal, distinct, first, latest, previous = 0, 0, None, None, None
    for conversation, turn, initial, fault, *_ in rows:
        if turn is not None and turn != latest:
            first, latest, distinct = turn if first is None else first, turn, distinct + 1
        illegal += previous is not None and previous + initial not in ("su", "ua", "au")
        previous = initial
        if fault:
            faults[fault] += 1
        if len(turns) == _SEGMENT:
            plans = {end: plan for end in FOLLOWS if (plan := _through(plans, turns, end))}
            turns = ""
        known = initial if initial in ROLES or initial == "s" else "?"
        turns += "x" if fault in ("blank", "duplicate") else {"?": "!"}.get(known, known.upper()) if fault else known
    cost, edits = _through(plans, turns, "^a")
    yield conversation, 0 if first is None else latest - first + 1 - distinct, *faults.values(), illegal, cost, edits


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with NULL texts and roles as empty ones, and a digest that orders turns of one number and role."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _per_conversation(rows: DataFrame, order: list[str], work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``work`` makes of each conversation's rows, which pass it in ``order``.

    Spark deals and sorts the rows, spilling to disk, so no conversation is held whole.
    """
    ship_package(rows.sparkSession)
    names = [part.split()[0] for part in schema.split(", ")]
    types = [{"bigint": pa.int64(), "string": pa.string()}[part.split()[1]] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        incoming = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        made = (row for _, own in groupby(incoming, key=lambda row: row[0]) for row in work(own))
        while part := list(islice(made, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*part, strict=True), types, strict=True)], names)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, schema)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns (conv_id, turn, role, text)``.

    A turn is blank, else a duplicate (same role and text as an earlier one), else
    truncated (its text does not end with . ! or ?). Blank turns and duplicates are
    deleted; others are kept, given another role or deleted, and empty turns are
    put in, until the roles read (system) user assistant user assistant ...
    Columns: conv_id, ``gaps`` in the turn numbers, ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours that may not follow one another), ``cost`` and ``edits``
    (K, R, D or I each, in order).

    NULL turn numbers come first; turns of one number are ordered by role and digest.
    NULL roles and texts count as empty. An empty table gives no rows.
    """
    rows = _in_order(turns).withColumn("last", F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))).drop("text").repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", "blank").when(F.col("copy"), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("copy", copy).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"), "role", "digest")
    schema = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, edits string"
    return _per_conversation(rows, ["turn", "role", "digest"], _plan, schema)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of a conversation's turns after the edits, which come in its first row."""
    edits, last = iter(next(rows)[-1]), "^"
    for *_, role, text, _, _, _ in chain(rows, [(None,) * 7]):
        for edit in edits:
            if edit != "D":
                speaker = role if edit == "K" else ROLES[FOLLOWS[last][-1]]
                last = speaker[0]
                yield speaker, "" if edit == "I" else text
            if edit != "I":
                break


def _with_edits(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns, each conversation's edits ahead of them in a row of their own."""
    heads = plans.select("conv_id", F.lit(None).cast("bigint").alias("turn"), *(F.lit("").alias(c) for c in ("role", "text", "digest")), F.lit(0).alias("is_turn"), "edits")
    return _in_order(turns).select("*", F.lit(1).alias("is_turn"), F.lit(None).cast("string").alias("edits")).union(heads)


_ORDER = ["is_turn", "turn", "role", "digest"]


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` after the edits that :func:`plan_repairs` found, numbered from 0."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        first = next(rows)
        yield from ((first[0], turn, *row) for turn, row in enumerate(_edited(chain([first], rows))))

    return _per_conversation(_with_edits(turns, plans), _ORDER, work, "conv_id bigint, turn bigint, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: the digest of each repaired conversation, written ``role:text`` line by line."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        first, digest = next(rows), hashlib.sha256()
        for turn, (role, text) in enumerate(_edited(chain([first], rows))):
            digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode("utf-8", "replace"))
        yield first[0], digest.hexdigest()

    return _per_conversation(_with_edits(turns, plans), _ORDER, work, "conv_id bigint, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`plan_repairs` with the digest of each repaired conversation."""
    plans = stored(plan_repairs(turns), "repairs")
    return plans.join(repaired_digests(turns, plans), "conv_id")
