"""Shards of near-equal bytes whose documents lie close together in their metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import number_rows, stored

_DIGIT_BITS = 12
_KEY_BITS = 60  # 30 bits of a row's place along a dimension, 30 of a hash that splits ties


def text_place(text: Column) -> Column:
    """A number that orders texts by their first six bytes, to use a text column as a dimension."""
    return F.coalesce(F.conv(F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double"), F.lit(0.0))


def kd_shards(rows: DataFrame, dimensions: dict[str, Column], size: str, identity: list[str], shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``rows`` with ``shard`` (int from 0) and ``slot`` (gapless from 0 within a shard).

    A k-d tree: the table is split along the dimension in which its rows lie
    widest apart, at the weighted median of ``size``, and each part again, until
    there are ``shards`` leaves (or as many as ``target_bytes`` asks for). A leaf
    differs from the others by rounding and at most about one row per split.

    ``dimensions`` are numeric expressions; NULL counts as their smallest value.
    ``identity`` columns tell rows apart where they tie on a dimension; rows equal
    in all of them stay together. NULL sizes count as 0. An empty table gives no rows.
    """
    rows = rows.drop("shard", "slot")
    names = [f"_d{i}" for i in range(len(dimensions))]
    points = stored(
        rows.select(F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("_size"), F.pmod(F.xxhash64(*identity), F.lit(1 << 30)).alias("_tie"), *(d.cast("double").alias(n) for n, d in zip(names, dimensions.values(), strict=True))),
        "points",
    )
    ends = points.agg(F.sum("_size").alias("bytes"), *(f(n).alias(f"{f.__name__}{n}") for n in names for f in (F.min, F.max))).first()
    low = {n: ends[f"min{n}"] or 0.0 for n in names}
    span = {n: ((ends[f"max{n}"] or 0.0) - low[n]) or 1.0 for n in names}
    if shards is None:
        shards = max(1, -(-(ends["bytes"] or 0) // target_bytes))

    def keys(place: dict[str, Column], tie: Column) -> dict[str, Column]:
        scaled = {n: ((F.coalesce(place[n], F.lit(low[n])) - low[n]) / span[n] * ((1 << 30) - 1)).cast("bigint") for n in names}
        return {n: F.shiftleft(v, 30) + tie for n, v in scaled.items()}

    points = points.select("_size", *(k.alias(n) for n, k in keys({n: F.col(n) for n in names}, F.col("_tie")).items()))
    # leaves to make below each open node; cuts: node -> (dimension, first key of the right part, left leaves)
    open_nodes, cuts = {1: shards}, {}
    while open_nodes := {node: leaves for node, leaves in open_nodes.items() if leaves > 1}:
        level = points.withColumn("_node", _node(cuts, {n: F.col(n) for n in names})).where(F.col("_node").isin(*open_nodes))
        widths = level.groupBy("_node").agg(F.sum("_size").alias("bytes"), *((F.max(n) - F.min(n)).alias(n) for n in names)).collect()
        widest = {r["_node"]: max(names, key=lambda n: (r[n], n)) for r in widths}
        shares = {r["_node"]: r["bytes"] * (open_nodes[r["_node"]] // 2) / open_nodes[r["_node"]] for r in widths}
        medians = _weighted_cuts(level, widest, shares)
        for node, leaves in list(open_nodes.items()):
            cuts[node] = (widest.get(node, names[0]), medians.get(node, 0))
            open_nodes |= {2 * node: leaves // 2, 2 * node + 1: leaves - leaves // 2}
            del open_nodes[node]
    leaves = sorted(_leaves(cuts), key=lambda node: bin(node)[3:])
    place = keys({n: d.cast("double") for n, d in zip(names, dimensions.values(), strict=True)}, F.pmod(F.xxhash64(*identity), F.lit(1 << 30)))
    shard = F.element_at(F.create_map(*(F.lit(x) for pair in ((leaf, i) for i, leaf in enumerate(leaves)) for x in pair)), _node(cuts, place))
    return number_rows(rows.withColumn("shard", shard), "shard", identity, "slot")


def _leaves(cuts: dict) -> list[int]:
    return [c for node in cuts for c in (2 * node, 2 * node + 1) if c not in cuts] or [1]


def _node(cuts: dict[int, tuple[str, int]], place: dict[str, Column], node: int = 1) -> Column:
    """The tree node that a row has reached."""
    if node not in cuts:
        return F.lit(node)
    name, first_right = cuts[node]
    return F.when(place[name] < first_right, _node(cuts, place, 2 * node)).otherwise(_node(cuts, place, 2 * node + 1))


def _weighted_cuts(level: DataFrame, widest: dict[int, str], shares: dict[int, float]) -> dict[int, int]:
    """Per node, the key along its widest dimension below which its share of bytes lies.

    Found digit by digit: each pass sums bytes by the key's next digit, so the
    driver sees at most 4096 sums per node, whatever the number of rows.
    """
    if not widest:  # no rows
        return {}
    key = F.coalesce(*(F.when(F.col("_node") == node, F.col(name)) for node, name in widest.items()))
    found, left = dict.fromkeys(widest, 0), dict(shares)
    for shift in range(_KEY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        within = F.coalesce(*(F.when(F.col("_node") == node, F.lit(prefix)) for node, prefix in found.items()))
        same = level.where(F.shiftright(key, shift + _DIGIT_BITS) == within)
        digit = F.shiftright(key, shift).bitwiseAND((1 << _DIGIT_BITS) - 1)
        sums = same.groupBy("_node", digit.alias("digit")).agg(F.sum("_size").alias("bytes")).collect()
        for node in found:
            own, chosen = sorted((r["digit"], r["bytes"]) for r in sums if r["_node"] == node), 0
            for chosen, size in own:
                if size > left[node]:
                    break
                left[node] -= size
            found[node] = (found[node] << _DIGIT_BITS) + chosen
    return found
