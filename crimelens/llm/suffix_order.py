"""Suffix sorting with a difference cover, in numpy.

Positions whose index is not divisible by three are the sample. Their triples
of symbols are sorted and named; the names form a shorter string that is
sorted the same way; the remaining suffixes are placed by their first symbol
and the rank of the sampled suffix behind it. Names stop being refined once
they cover ``depth`` symbols: suffixes alike that far may stand in any order,
but stand together.
"""

from __future__ import annotations

import numpy as np

# Three names must fit into 63 bits.
MAX_SYMBOLS = 2_000_000


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """The place of each suffix of ``text`` (positive int64 symbols) in sorted order, from 1.

    ``text`` holds at most MAX_SYMBOLS symbols, none larger than that.
    """
    n = len(text)
    if n < 3:
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        ranks = np.empty(n, np.int64)
        ranks[order] = np.arange(1, n + 1)
        return ranks
    padded = np.concatenate([text, np.zeros(4, np.int64)])
    base = int(padded.max()) + 1
    # A sampled empty suffix at n keeps the two halves of the reduced string apart when n % 3 == 1.
    first = np.arange(1, n + (n % 3 == 1), 3)
    second = np.arange(2, n, 3)
    sample = np.concatenate([first, second])
    triples = (padded[sample] * base + padded[sample + 1]) * base + padded[sample + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    names = names.astype(np.int64) + 1
    if len(distinct) < len(sample) and depth > 3:
        names = suffix_ranks(names, -(-depth // 3))

    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    sample = sample[np.argsort(names)]
    sample = sample[sample < n]
    rest = np.arange(0, n, 3)
    width = int(rank.max()) + 1
    rest_keys = padded[rest] * width + rank[rest + 1]
    order = np.argsort(rest_keys)
    rest, rest_keys = rest[order], rest_keys[order]

    # How many of the remaining suffixes stand before each sampled one.
    before = np.empty(len(sample), np.int64)
    one = sample % 3 == 1
    i = sample[one]
    before[one] = np.searchsorted(rest_keys, padded[i] * width + rank[i + 1])
    i = sample[~one]
    long_keys = (padded[rest] * base + padded[rest + 1]) * width + rank[rest + 2]
    # Suffixes tied by the depth limit may be out of order in the longer key; put them right.
    order = np.argsort(long_keys)
    rest, long_keys = rest[order], long_keys[order]
    before[~one] = np.searchsorted(long_keys, (padded[i] * base + padded[i + 1]) * width + rank[i + 2])

    np.maximum.accumulate(before, out=before)
    ranks = np.empty(n, np.int64)
    places = before + np.arange(len(sample))
    ranks[sample] = places + 1
    free = np.ones(n, bool)
    free[places] = False
    ranks[rest] = np.flatnonzero(free) + 1
    return ranks


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``starts`` begin a ``length``-symbol string that begins at another of them too."""
    ranks = suffix_ranks(text.astype(np.int64) + 1, length)
    order = starts[np.argsort(ranks[starts])]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    found = np.zeros(len(text), bool)
    for at in range(0, len(order) - 1, 20_000):
        left, right = order[at : at + 20_000], order[at + 1 : at + 20_001]
        left = left[: len(right)]
        same = (windows[left] == windows[right]).all(axis=1)
        found[left[same]] = True
        found[right[same]] = True
    return found[starts]
