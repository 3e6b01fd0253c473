"""Filling sequences of fixed capacity with pieces of given sizes, by column generation.

A pattern says how many pieces of each size share a sequence. A linear program
decides how often each pattern is used; new patterns come from a knapsack over
its prices, until none would save anything.
"""

from __future__ import annotations

import numpy as np

ROUNDS = 3000
NEAR = 1.002  # the program ends within this factor of the fewest sequences


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pieces that fit together; a size may be taken again and again."""
    worth, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        n = np.searchsorted(sizes, room, "right")
        worth[room] = worth[room - 1]
        if n:
            values = worth[room - sizes[:n]] + prices[:n]
            k = int(values.argmax())
            if values[k] > worth[room]:
                worth[room], taken[room] = values[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(worth[capacity]), pattern


def fill(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all pieces are placed; ``sizes`` rise."""
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    for _ in range(ROUNDS):
        worth, pattern = _best_pattern(sizes, inverse.sum(0), capacity)
        if worth <= NEAR:
            break
        times, step = inverse @ counts, inverse @ pattern
        ratios = np.where(step > 1e-6, np.maximum(times, 0) / np.maximum(step, 1e-6), np.inf)
        near = ratios <= ratios.min() + 1e-7 * (1 + ratios.min())
        out = int(np.where(near, step, 0).argmax())  # of equal choices, the numerically safest
        basis[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    times = np.floor(np.maximum(inverse @ counts, 0) + 1e-6).astype(np.int64)
    left = np.asarray(counts, np.int64).copy()
    plan = []
    for column, n in sorted(zip(basis.T.astype(np.int64).tolist(), times.tolist()), reverse=True):
        pattern = np.array(column)
        n = min(n, int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if n > 0:
            left -= n * pattern
            plan.append((pattern, n))
    # What rounding down left over: at most a few pieces for each pattern, largest first.
    rest: list[list] = []
    for k in reversed(range(len(sizes))):
        for _ in range(int(left[k])):
            own = next((r for r in rest if r[0] >= sizes[k]), None)
            if own is None:
                rest.append(own := [capacity, np.zeros(len(sizes), np.int64)])
            own[0] -= sizes[k]
            own[1][k] += 1
    return plan + [(pattern, 1) for _, pattern in rest]
