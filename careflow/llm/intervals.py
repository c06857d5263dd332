"""Find long repeated strings from a suffix array and its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by comparing several times the length before in each step."""
    n, rank, length = len(symbols), symbols, 1
    while True:
        # As many ranks of consecutive parts as fit one number are compared at once.
        bits = int(rank.max() + 1).bit_length()
        parts = 62 // bits
        key = np.zeros(n, np.int64)
        for start in range(0, parts * length, length):
            key <<= bits
            key[: max(n - start, 0)] |= rank[start:] + 1
        order = np.argsort(key)
        ordered = key[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        length *= parts


def repeated_starts(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Starts of all strings of ``min_length`` symbols that occur at two places or more.

    Breadth-first from the empty string, each interval of suffixes with a common
    prefix is extended backward by every symbol before it. The first interval to
    end at a place tells the length that its two neighbours share there, in
    increasing order; the places still open when ``min_length`` is reached share
    at least that much. The last symbol must occur nowhere else.
    """
    n = len(symbols)
    if n <= min_length:
        return np.empty(0, np.int64)
    order = suffix_array(symbols)
    before = symbols[order - 1]
    # Every suffix's place, and with it where the suffix that starts one symbol earlier stands.
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    target = place[order - 1]
    by_symbol = np.empty(n, np.int64)
    by_symbol[target] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]
    # Where the symbol before the suffix changes: only there, and at its bounds, can an interval
    # meet a symbol for the first or last time.
    changes = np.flatnonzero(before[1:] != before[:-1]) + 1
    n_changes = np.zeros(n, np.int64)
    n_changes[changes] = 1
    n_changes = np.cumsum(n_changes)
    is_open = np.ones(n + 1, bool)
    is_open[[0, n]] = False
    low, high = np.array([0]), np.array([n - 1])
    for _ in range(min_length):
        skipped = n_changes[low]
        sizes = n_changes[high] - skipped
        ends = np.cumsum(sizes)
        at = changes[np.arange(ends[-1]) + np.repeat(skipped - ends + sizes, sizes)]
        first, last = np.concatenate([low, at]), np.concatenate([high, at - 1])
        # The first and last place of each symbol in an interval bound the extended interval.
        new_low = np.sort(target[first[preceding[first] < np.concatenate([low, np.repeat(low, sizes)])]])
        new_high = np.sort(target[last[following[last] > np.concatenate([high, np.repeat(high, sizes)])]])
        new = is_open[new_high + 1]
        low, high = new_low[new], new_high[new]
        is_open[high + 1] = False
        if not len(low):
            break
    shared = np.flatnonzero(is_open[1:n]) + 1
    is_start = np.zeros(n, bool)
    is_start[order[shared - 1]] = is_start[order[shared]] = True
    return np.flatnonzero(is_start)
