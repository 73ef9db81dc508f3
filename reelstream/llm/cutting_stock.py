"""Cutting-stock patterns by column generation: how to fill sequences with pieces of given lengths."""

import numpy as np

# An exchange of patterns divides by its pivot; smaller ones would blow up rounding errors.
PIVOT = 1e-4
# Exchanges between two fresh inversions, so that rounding errors can't build up.
REFRESH = 50


def _knapsack(values: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """best[c]: the highest total value of pieces, each used any number of times, within length c."""
    best = np.zeros(capacity + 1)
    for value, length in zip(values, lengths):
        copies = 1
        while value > 0 and copies * length <= capacity:
            shift = copies * length
            best[shift:] = np.maximum(best[shift:], best[:-shift] + copies * value)
            copies *= 2
    return best


def _pattern(best, values, lengths, capacity: int) -> np.ndarray:
    """The pieces behind ``best[capacity]``, as counts by length."""
    counts = np.zeros(len(lengths), np.int64)
    while best[capacity] > 1e-12:
        fits = np.flatnonzero(lengths <= capacity)
        gap = np.abs(best[capacity - lengths[fits]] + values[fits] - best[capacity])
        k, copies = fits[gap.argmin()], 1
        while 2 * copies * lengths[k] <= capacity and abs(
                best[capacity - 2 * copies * lengths[k]] + 2 * copies * values[k] - best[capacity]) < 1e-9:
            copies *= 2
        counts[k] += copies
        capacity -= copies * lengths[k]
    return counts


def linear_program(lengths: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 1e-3):
    """Patterns (as columns) and how often to use each, so that all pieces are packed in about as few
    sequences as fractional use allows.

    The simplex method starts from the fullest patterns, each used until a length runs out. The
    knapsack program then finds patterns that the present prices undervalue. Prices are drawn towards the lengths' shares of a
    sequence, their values when nothing is wasted, which keeps the search from swinging; the pull
    weakens whenever a round gains little. The search ends when less than ``tolerance`` is wasted, or
    when rounds at the true prices gain little too. It also ends when rounding errors have spoilt the
    latest patterns; it then returns the ones before them, which serve all demand as well.
    """
    patterns, use = _first_patterns(lengths, demand, capacity)
    inverse = np.linalg.inv(patterns)
    sound, exchanges = (patterns.copy(), use), 0
    share = lengths / capacity
    pull = 0.9
    while use.sum() > (1 + tolerance) * (share @ demand):
        prices = np.maximum(inverse.sum(axis=0), 0)
        before = use.sum()
        drawn = pull * share + (1 - pull) * prices
        best = _knapsack(drawn, lengths, capacity)
        # The best pattern with each length in it: many columns from one knapsack run.
        for k in np.argsort(-(drawn + best[capacity - lengths]) - 1e-3 * prices / share):
            column = _pattern(best, drawn, lengths, capacity - lengths[k])
            column[k] += 1
            direction = inverse @ column
            if direction.sum() <= 1 + 1e-7:  # it costs as much as the patterns it would replace
                continue
            open_ = direction > PIVOT
            if not open_.any():
                continue
            ratio = np.where(open_, use / np.where(open_, direction, 1), np.inf)
            # Of the patterns that run out first, the one with the largest pivot leaves.
            out = int(np.where(ratio <= ratio.min() + 1e-9, direction, -np.inf).argmax())
            use = np.maximum(use - ratio[out] * direction, 0)
            use[out] = ratio[out]
            row = inverse[out] / direction[out]
            inverse -= np.outer(direction, row)
            inverse[out] = row
            patterns[:, out] = column
            exchanges += 1
            if exchanges % REFRESH == 0:
                fresh = _inverted(patterns, demand)
                if fresh is None:
                    return sound
                inverse, use = fresh
                sound = patterns.copy(), use
        fresh = _inverted(patterns, demand)
        if fresh is None:
            return sound
        inverse, use = fresh
        sound = patterns.copy(), use
        if use.sum() > (1 - tolerance / 10) * before:
            if pull < 0.01:
                break
            pull /= 3
    return sound


def _inverted(patterns: np.ndarray, demand: np.ndarray):
    """The inverse of the patterns and the use of each that meets the demand; None if rounding prevents it."""
    try:
        inverse = np.linalg.inv(patterns)
    except np.linalg.LinAlgError:
        return None
    use = inverse @ demand
    served = np.allclose(patterns @ use, demand, rtol=1e-6, atol=1e-6 * max(1, demand.max()))
    return (inverse, np.maximum(use, 0)) if served and use.min() > -1e-3 * max(1, use.max()) else None


def _fullest(lengths: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """A pattern with the longest piece left and the fullest choice of others that are left."""
    counts = np.zeros(len(lengths), np.int64)
    longest = int(np.flatnonzero(left)[-1])
    counts[longest] = 1
    capacity -= lengths[longest]
    reached = np.zeros(capacity + 1, bool)
    reached[0] = True
    parts, part = [], np.full(capacity + 1, -1)
    for k in np.flatnonzero((left > counts) & (lengths <= capacity))[::-1]:
        copies, most = 1, min(left[k] - counts[k], capacity // lengths[k])
        while most > 0:
            copies = min(copies, most)
            shift = copies * lengths[k]
            if shift <= capacity:
                new = np.flatnonzero(reached[:-shift] & ~reached[shift:]) + shift
                part[new], reached[new] = len(parts), True
                parts.append((k, copies))
            most -= copies
            copies *= 2
        if reached[capacity]:
            break
    fill = int(np.flatnonzero(reached)[-1])
    while fill:
        k, copies = parts[part[fill]]
        counts[k] += copies
        fill -= copies * lengths[k]
    return counts


def _first_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int):
    """One pattern for each length that runs out, with its (fractional) use: an invertible start."""
    left, patterns, use = demand.astype(float), np.diag(capacity // lengths), np.zeros(len(lengths))
    while left.any():
        column = _fullest(lengths, np.ceil(left).astype(np.int64), capacity)
        ratio = np.where(column > 0, left / np.maximum(column, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out], use[out] = column, ratio[out]
        left = left - ratio[out] * column
        left[(left < 1e-9) | (ratio <= ratio[out])] = 0
    return patterns, use


def packing_plan(lengths, demand, capacity: int):
    """[(counts by length, times)]: whole patterns that pack every piece exactly once.

    Fractional uses are rounded down; what that leaves (a few sequences for each length, whatever the
    input's size) is packed by the fullest patterns, one after another. ``lengths`` rise and none
    exceeds ``capacity``.
    """
    lengths, left = np.asarray(lengths, np.int64), np.asarray(demand, np.int64).copy()
    plan = []
    if not len(lengths):
        return plan
    patterns, use = linear_program(lengths, left, capacity)
    for column, times in zip(patterns.T, np.floor(use + 1e-6).astype(np.int64)):
        held = column > 0
        times = min(times, (left[held] // column[held]).min())
        if times > 0:
            plan.append((column.copy(), int(times)))
            left -= times * column
    while left.any():
        column = _fullest(lengths, left, capacity)
        held = column > 0
        times = int((left[held] // column[held]).min())
        plan.append((column, times))
        left -= times * column
    return plan
