"""Whiten embeddings: uncorrelated components of unit variance, exact to double precision."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored
from cardwatch.session import ship_package

UNITS, OFFSET = 1024, 100_000  # an entry c is counted as the whole number floor(1024 c) + 100000
LARGEST = 2.0**15  # entries from here on are taken for faults, as infinite ones are
_LOW = (1 << 32) - 1


def whole_numbers(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, x)`` for each length of vector: the row numbers, and the entries as whole numbers.

    Left out are NULL and empty vectors and those with a NULL, non-finite or oversized entry.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    entries = pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False)  # NULL becomes NaN
    row = np.repeat(np.arange(len(lengths)), lengths)
    usable = lengths > 0
    usable[row[~(np.abs(entries) < LARGEST)]] = False
    for length in np.unique(lengths[usable]):
        rows = np.flatnonzero(usable & (lengths == length))
        x = entries[np.isin(row, rows)].reshape(-1, length)
        yield rows, np.floor(x * UNITS).astype(np.int64) + OFFSET


def _totals(vectors: DataFrame, add, width_key: str) -> DataFrame:
    """Sums of whole-number arrays by key: ``add`` collects a task's in a dict, which are then added up by key."""
    schema = f"{width_key} int, totals array<bigint>"

    def rows(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for key, totals in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int32()), pa.array([totals.tolist()], pa.list_(pa.int64()))], [width_key, "totals"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            add(found, batch.column(0))
        yield from rows(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, totals in zip(batch[width_key].to_pylist(), batch["totals"], strict=True):
                found[key] = found.get(key, 0) + totals.values.to_numpy()
        yield from rows(found)

    return vectors.mapInArrow(collect, schema).repartition(width_key).mapInArrow(merge, schema)


def _add_sums(found: dict[int, np.ndarray], vectors: pa.Array) -> None:
    for _, x in whole_numbers(vectors):
        found[x.shape[1]] = found.get(x.shape[1], 0) + np.concatenate([[len(x)], x.sum(axis=0)])


def _product_adder(centre: np.ndarray):
    """Adds up the products of all pairs of dimensions, exactly: 32 low bits apart from the rest."""
    size = len(centre)

    def add(found: dict[int, np.ndarray], vectors: pa.Array) -> None:
        for _, x in whole_numbers(vectors):
            if x.shape[1] != size:
                continue
            z = (x - centre).astype(float)
            at_once = max(1, int(2.0**53 // max(1.0, np.abs(z).max() ** 2)))  # so that float sums stay whole numbers
            for start in range(0, len(z), at_once):
                part = z[start : start + at_once]
                products = (part.T @ part).astype(np.int64)
                for i, row in enumerate(products):
                    found[i] = found.get(i, 0) + np.concatenate([row >> 32, row & _LOW])

    return add


def _long_double(exact: np.ndarray) -> np.ndarray:
    """Python integers of any size as long doubles."""
    high = exact.astype(float)
    rest = exact - np.vectorize(int, otypes=[object])(high)
    return high.astype(np.longdouble) + rest.astype(float)


def _symmetric(matrix: np.ndarray) -> np.ndarray:
    """Without what rounding made different above and below the diagonal."""
    return (matrix + matrix.T) / 2


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric long-double matrix.

    Starts from float32 eigenvectors. Each round multiplies them by a correction
    that doubles the right digits (Ogita and Aishima, 2018). Eigenvalues closer than the present error
    cannot be told apart that way: their vectors are corrected as a group, and
    turned within it by the eigenvectors of the small matrix that they span (2019).
    """
    x = np.linalg.eigh(matrix.astype(np.float32) / np.float32(np.abs(matrix).max() or 1))[1].astype(np.longdouble)
    size, norm, before = len(matrix), float(np.linalg.norm(matrix.astype(float), 2)), np.inf
    for _ in range(rounds):
        r, s = (_symmetric(m) for m in (np.eye(size) - x.T @ x, x.T @ matrix @ x))
        values = np.diag(s) / (1 - np.diag(r))
        error = 2 * (np.linalg.norm((s - np.diag(values)).astype(float), 2) + norm * np.linalg.norm(r.astype(float), 2))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= error
        correction = np.where(close, r / 2, (s + values * r) / np.where(close, 1, gap))
        x = x + x @ correction
        change = float(np.abs(correction).max())
        order = np.argsort(-values)
        for group in np.split(order, np.flatnonzero(-np.diff(values[order]) > error) + 1):
            if len(group) > 1:
                part = x[:, group]
                spanned = part.T @ (matrix @ part - values[group].mean() * part)
                x[:, group] = part @ np.linalg.eigh(_symmetric(spanned).astype(float))[1]
        if change < 1e-18 * size or (change < 1e-15 and change > before / 2):
            break
        before = change
    x = x + x @ (np.eye(size) - x.T @ x) / 2
    values = np.diag(x.T @ matrix @ x) / np.diag(x.T @ x)
    order = np.argsort(-values)
    return values[order], (x / np.sqrt(np.diag(x.T @ x)))[:, order]


@dataclass
class Whitening:
    """``count`` vectors, their sums by dimension, the largest eigenvalues' share of the variance, and what turns centred vectors into components."""

    count: int
    sums: np.ndarray
    explained: list[float]
    turn: np.ndarray


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on all rows of ``vectors (embedding)``; None without usable vectors.

    Vectors are usable if they have the commonest length (of equally common ones the greatest) and no faulty
    entry. The covariance is exact: tasks sum whole numbers, and only one sum per
    pair of dimensions reaches the driver. Components without variance are left out.
    """
    ship_package(vectors.sparkSession)
    column = vectors.select("embedding")
    sums = stored(_totals(column, _add_sums, "length"), "sums").orderBy(F.desc(F.get("totals", F.lit(0))), F.desc("length")).first()
    if sums is None:
        return None
    count, total = sums["totals"][0], np.array(sums["totals"][1:], object)
    centre = np.array([round(t / count) for t in total], np.int64)
    rows = sorted(_totals(column, _product_adder(centre), "dimension").collect())
    halves = np.array([r["totals"] for r in rows], object).reshape(len(rows), 2, -1)
    products, rest = halves[:, 0] * (1 << 32) + halves[:, 1], total - count * centre
    covariance = _long_double(count * products - np.outer(rest, rest)) / np.longdouble(count) ** 2
    values, basis = refined_eigenvectors(covariance)
    kept = [i for i in range(min(components, len(values))) if values[i] > 1e-15 * values[0]]
    return Whitening(count, total.astype(np.int64), [float(values[i] / np.trace(covariance)) for i in kept], (basis[:, kept] / np.sqrt(values[kept])).astype(float))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for each usable row of ``vectors (vec_id, embedding)``.

    ``whitened`` has one number per component. ``deviation`` is the exact sum of squares
    of (count * x - sum) over the dimensions, a decimal.
    """
    ship_package(vectors.sparkSession)
    count, sums, turn = fitted.count, fitted.sums, fitted.turn

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in whole_numbers(batch["embedding"]):
                if x.shape[1] == len(sums):
                    off = count * x - sums
                    high, low = off >> 24, off & ((1 << 24) - 1)  # squares of the parts fit into 64 bits
                    parts = [pa.array(p.sum(axis=1)) for p in (high * high, high * low, low * low)]
                    whitened = pa.array((off / count @ turn).tolist(), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(at)), *parts, whitened], ["vec_id", "high", "middle", "low", "whitened"])

    found = vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(rows, "vec_id bigint, high bigint, middle bigint, low bigint, whitened array<double>")
    high, middle, low = (F.col(c).cast("decimal(20,0)") for c in ("high", "middle", "low"))
    deviation = high * F.lit(1 << 48).cast("decimal(16,0)") + middle * F.lit(1 << 25).cast("decimal(9,0)") + low
    return found.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), "whitened")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of the ``whitened`` numbers differs from the identity."""
    if not components:
        return 0.0
    entry = [F.get("whitened", F.lit(i)) for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    means = whitened.agg(*(F.avg(e) for e in entry), *(F.avg(entry[i] * entry[j]) for i, j in pairs)).first()
    return max((abs(means[components + k] - means[i] * means[j] - (i == j)) for k, (i, j) in enumerate(pairs)))


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per usable vector of ``vectors (vec_id, embedding)`` and component, numbered from 1 by falling variance.

    Columns: vec_id, component, ``n`` (vectors fitted), ``deviation`` (see :func:`whiten`), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``.
    Repeated rows count and appear as often as they stand there. Without usable
    vectors, or if all are equal, there are no rows.
    """
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        fitted = Whitening(1, np.zeros(0, np.int64), [], np.zeros((0, 0)))
    rows = stored(whiten(vectors, fitted), "whitened")
    shares = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(identity_error(rows, len(fitted.explained))).alias("identity_error"),
    )
