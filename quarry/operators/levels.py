"""Splitting a series into runs of a steady level."""

from __future__ import annotations

import numpy as np

#: Costs closer than this are equal; they differ by rounding only.
EQUAL = 1e-9


def steady_runs(levels: np.ndarray, penalty: float) -> list[int]:
    """Lengths of the runs with the least sum of squared distances from each run's mean, plus ``penalty`` per run.

    Of equally good divisions, the one with fewer runs counts, then the one whose first
    differing run is shorter. The best division up to each point extends one up to an earlier
    point. A start of the last run that is worse than the best by more than the penalty is never
    needed again, which keeps the number of starts small where levels change.
    """
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (levels, levels**2))
    best, runs, before = np.zeros(len(sums)), np.zeros(len(sums), int), np.zeros(len(sums), int)

    def lengths(end: int) -> list[int]:
        found = []
        while end:
            found.append(int(end - before[end]))
            end = before[end]
        return found[::-1]

    starts = np.array([0])
    for end in range(1, len(sums)):
        total = sums[end] - sums[starts]
        costs = best[starts] + squares[end] - squares[starts] - total**2 / (end - starts)
        least = costs.min()
        tied = starts[costs <= least + EQUAL].tolist()
        start = tied[0] if len(tied) == 1 else min(tied, key=lambda s: (runs[s], [*lengths(s), end - s]))
        best[end], runs[end], before[end] = least + penalty, runs[start] + 1, start
        starts = np.append(starts[costs <= least + penalty + EQUAL], end)
    return lengths(len(levels))
