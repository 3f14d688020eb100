"""Split a sequence of estimates into regimes of steady value."""

from __future__ import annotations

import numpy as np

# Costs this close are equal.
TIE = 1e-9


def steady_regimes(values: np.ndarray) -> list[int]:
    """Where regimes begin (0 first), so that squared deviations from regime means plus a penalty each are least.

    The penalty is ``4 v ln m`` for m values, v being half the mean squared difference of neighbours.  Of equal
    splits the one with the fewest regimes wins, then the one with the earliest borders.

    The best split of every tail follows from those of shorter tails.  An end that a regime would rather not
    reach from here is never reached from further left either, so it is given up.
    """
    m = len(values)
    steps = np.diff(values)
    penalty = 4 * (steps @ steps / (2 * (m - 1)) if m > 1 else 0.0) * np.log(m)
    shifted = values - values.mean()
    total, squares = (np.append(0, np.cumsum(x)) for x in (shifted, shifted**2))
    cost, count, following = np.zeros(m + 1), np.zeros(m + 1, np.int64), np.zeros(m + 1, np.int64)
    ends = np.array([m])
    for start in range(m - 1, -1, -1):
        spread = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        own = cost[ends] + np.maximum(spread, 0)
        best = np.flatnonzero(own <= own.min() + TIE)
        best = best[count[ends[best]] == count[ends[best]].min()]
        end = ends[best].min()
        cost[start] = own.min() + penalty
        count[start], following[start] = count[end] + 1, end
        ends = np.append(ends[own <= cost[start] + TIE], start)
    starts, at = [], 0
    while at < m:
        starts.append(at)
        at = int(following[at])
    return starts
