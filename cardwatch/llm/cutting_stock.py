"""The cutting-stock problem over a histogram of lengths, by column generation."""

from __future__ import annotations

import numpy as np

Pattern = tuple[int, ...]  # how many pieces of each size a full sequence takes


def patterns(sizes: list[int], demand: list[int], capacity: int, gap: float = 2e-3) -> list[tuple[Pattern, int]]:
    """Patterns and how often to use each, so that together they hold exactly ``demand`` pieces or more of each size.

    A linear program over patterns is solved by the simplex method. Its duals
    price the sizes, and a knapsack over the priced sizes finds the next pattern,
    until no plan can need fewer sequences by more than the share ``gap``. Pattern counts are
    rounded down; the pieces left over, fewer than a sequence per size, are packed
    best fit, longest first. The work depends on the number of sizes, not on the demand.
    """
    if not sizes:
        return []
    size, want = np.array(sizes), np.array(demand, float)
    m = len(size)
    columns = [tuple(int(capacity // size[i]) * (i == j) for j in range(m)) for i in range(m)]
    basis = list(range(m))
    inverse = np.diag(1.0 / (capacity // size))
    # distinct tiny extra demands keep the simplex method from cycling on ties
    target = want + 1e-6 * (1 + np.arange(m) / m)
    bound, steady = 0.0, inverse.sum(axis=0)
    while True:
        duals, used = inverse.sum(axis=0), inverse @ target
        # prices near the best so far swing less and need far fewer patterns
        for prices in (0.7 * steady + 0.3 * duals, duals):
            value, column = _knapsack(size, prices, capacity)
            if prices @ target / value > bound:
                bound, steady = prices @ target / value, prices / value
            if duals @ np.array(column) > 1 + 1e-9:
                break
        if used.sum() <= bound * (1 + gap):
            break
        direction = inverse @ np.array(column, float)
        ratio = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(np.argmin(ratio))
        pivot = inverse[leaves] / direction[leaves]
        inverse -= np.outer(direction, pivot)
        inverse[leaves] = pivot
        basis[leaves] = len(columns)
        columns.append(column)
    times = np.floor(np.maximum(inverse @ want, 0) + 1e-7).astype(int)
    chosen = {columns[b]: int(n) for b, n in zip(basis, times, strict=True) if n}
    held = sum((np.array(p) * n for p, n in chosen.items()), np.zeros(m, int))
    for pattern in _best_fit(size, np.maximum(np.array(demand) - held, 0), capacity):
        chosen[pattern] = chosen.get(pattern, 0) + 1
    return list(chosen.items())


def _knapsack(size: np.ndarray, price: np.ndarray, capacity: int) -> tuple[float, Pattern]:
    """The most valuable multiset of sizes within ``capacity``, by dynamic programming."""
    best = [np.zeros(capacity + 1)]
    for s, p in zip(size.tolist(), price.tolist(), strict=True):
        value, pieces = best[-1].copy(), 1
        while pieces * s <= capacity:  # 1, then 2, 4, ... more pieces: together any number
            np.maximum(value[pieces * s :], value[: -pieces * s] + pieces * p, out=value[pieces * s :])
            pieces *= 2
        best.append(value)
    taken, room = [0] * len(size), capacity
    for i in range(len(size) - 1, -1, -1):
        while room >= size[i] and best[i + 1][room] > best[i][room] + 1e-12:
            taken[i] += 1
            room -= int(size[i])
    return float(best[-1][capacity]), tuple(taken)


def _best_fit(size: np.ndarray, left: np.ndarray, capacity: int) -> list[Pattern]:
    open_by_room: dict[int, list[list[int]]] = {}
    for i in np.argsort(-size):
        for _ in range(int(left[i])):
            room = min((r for r, bins in open_by_room.items() if bins and r >= size[i]), default=capacity)
            pattern = open_by_room[room].pop() if open_by_room.get(room) else [0] * len(size)
            pattern[i] += 1
            open_by_room.setdefault(room - int(size[i]), []).append(pattern)
    return [tuple(p) for bins in open_by_room.values() for p in bins]
