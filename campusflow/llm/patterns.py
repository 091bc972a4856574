"""Cutting stock by column generation: how to fill sequences with pieces of given sizes.

The linear program has one row per piece size, however many pieces there are, so it
stays small for any corpus.
"""

from __future__ import annotations

import numpy as np


def _best_patterns(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable fillings of one sequence that hold each size at least once, as columns of counts."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        best[room] = best[room - 1]
        if fits:
            values = worth[:fits] + best[room - sizes[:fits]]
            top = int(values.argmax())
            if values[top] > best[room] + 1e-12:
                best[room], choice[room] = values[top], top
    starts = np.argsort(-(worth + best[capacity - sizes]))[:24]
    patterns = np.zeros((len(sizes), len(starts)))
    for column, first in enumerate(starts):
        patterns[first, column] += 1
        room = capacity - sizes[first]
        while room > 0:
            if choice[room] < 0:
                room -= 1
                continue
            patterns[choice[room], column] += 1
            room -= sizes[choice[room]]
    return patterns


def filling_patterns(
    sizes: list[int], demand: list[int], capacity: int, tolerance: float = 0.002
) -> list[tuple[np.ndarray, int]]:
    """``(pieces of each size, number of sequences)`` that together hold exactly the demand or a little more.

    ``sizes`` ascend and none exceeds ``capacity``.  The linear program is solved by
    the simplex method; new columns come from a knapsack priced by its dual values,
    until no filling could save more than ``tolerance`` of the sequences.
    Whole multiples of its patterns are used, and what rounding leaves over, a few
    pieces per size, is packed largest first.
    """
    sizes, demand = np.array(sizes), np.array(demand, float)
    if not len(sizes):
        return []
    basis = np.diag((capacity // sizes).astype(float))
    inverse, amounts = np.diag(1 / np.diag(basis)), demand / np.diag(basis)
    pool = np.zeros((len(sizes), 0))
    for _ in range(400):
        worth = inverse.sum(axis=0)
        pool = _best_patterns(sizes, np.maximum(worth, 0), capacity)
        if (worth @ pool).max() <= 1 + tolerance:
            break
        for _ in range(len(sizes)):
            values = inverse.sum(axis=0) @ pool
            enter = int(values.argmax())
            if values[enter] <= 1 + 1e-6:
                break
            change = inverse @ pool[:, enter]
            ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
            leave = int(ratios.argmin())
            amounts = np.maximum(amounts - ratios[leave] * change, 0)
            amounts[leave] = ratios[leave]
            basis[:, leave] = pool[:, enter]
            inverse[leave] /= change[leave]
            others = np.arange(len(sizes)) != leave
            inverse[others] -= np.outer(change[others], inverse[leave])
    left, found = demand.astype(int), []
    for column in np.argsort(-amounts):
        pattern = basis[:, column].astype(int)
        copies = int(amounts[column] + 1e-9)
        if copies:
            copies = min(copies, int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if copies:
            left -= copies * pattern
            found.append((pattern, copies))
    while left.any():
        pattern, room = np.zeros(len(sizes), int), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        copies = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= copies * pattern
        found.append((pattern, copies))
    return found
