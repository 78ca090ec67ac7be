"""A log-bilinear model of the next word, trained by noise-contrastive estimation.

A state vector is the sum of the vectors of the words before, each weighed by
its place. Its product with a word's own vector scores that word. Words of
similar frequency form groups of about the square root of their number; a
word's probability is its group's times its share of the group, so that
normalising takes a small part of the vocabulary for each token.

All weights lie in one table, a row for each word before a token, each word
that may come next, each group and each place. The last column of a row that
is scored is its bias; the state is 1 there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np

CONTEXT, WIDTH = 3, 12
BATCH, NOISE = 384, 32
# Tokens whose scores are in memory at a time.
SCORED_AT_ONCE = 1 << 15


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x / 2) / 2 + np.float32(0.5)


class LogBilinear:
    """The model, which starts from the words' frequencies: ``totals`` counts the training tokens of each word."""

    def __init__(self, totals: np.ndarray, seed: int = 7):
        n = self.n_words = len(totals)
        self.group_size = math.isqrt(n - 1) + 1
        share = (totals + 0.5) / (totals + 0.5).sum()
        self.noise = np.cumsum(share)
        groups = np.add.reduceat(share, np.arange(0, n, self.group_size))
        # Where the scored rows of words and of groups start, how many words make one, and their log frequencies.
        self.levels = [(n, 1, np.log(share).astype(np.float32)), (2 * n, self.group_size, np.log(groups).astype(np.float32))]
        self.places = np.arange(CONTEXT) + 2 * n + len(groups)
        self.weights = np.zeros((self.places[-1] + 1, WIDTH + 1), np.float32)
        self.weights[:n, :-1] = np.random.default_rng(seed).normal(0, 0.1, (n, WIDTH))
        self.weights[:n, -1] = 1
        for first, _, logs in self.levels:
            self.weights[first : first + len(logs), -1] = logs
        self.weights[self.places] = CONTEXT**-0.5
        self.weights[self.places, -1] = 1 / CONTEXT
        # A sum of mean squared slopes for each row, by which its steps shrink.
        self.slopes = np.full(len(self.weights), 1e-3, np.float32)

    def _state(self, near: np.ndarray) -> np.ndarray:
        return np.einsum("tpc,pc->tc", near, self.weights[self.places])

    def step(self, before: np.ndarray, words: np.ndarray, rate: float, rng: np.random.Generator) -> np.ndarray:
        """Learn to tell ``words`` from noise after the words ``before``; returns the changed rows."""
        w = self.weights
        near = w[before]
        state = self._state(near)
        false = np.minimum(np.searchsorted(self.noise, rng.random(NOISE)), self.n_words - 1)
        back = np.zeros_like(state)
        rows, slopes = [], []
        for first, unit, logs in self.levels:
            own, other = words // unit, false // unit
            true_row, false_row = w[first + own], w[first + other]
            good = _sigmoid((state * true_row).sum(1) - logs[own] - np.float32(math.log(NOISE))) - 1
            bad = _sigmoid(state @ false_row.T - logs[other] - np.float32(math.log(NOISE)))
            back += good[:, None] * true_row + bad @ false_row
            rows += [first + own, first + other]
            slopes += [good[:, None] * state, bad.T @ state]
        back[:, -1] = 0
        rows += [before.ravel(), self.places]
        slopes += [(back[:, None] * w[self.places]).reshape(-1, WIDTH + 1), np.einsum("tpc,tc->pc", near, back)]

        # Add up the slopes of each changed row.
        rows = np.concatenate(rows)
        seen = np.zeros(len(w), bool)
        seen[rows] = True
        changed = np.flatnonzero(seen)
        slot = np.cumsum(seen) - 1
        cells = (slot[rows] * (WIDTH + 1))[:, None] + np.arange(WIDTH + 1)
        slope = np.bincount(cells.ravel(), np.concatenate(slopes).ravel()).reshape(-1, WIDTH + 1).astype(np.float32) / BATCH
        self.slopes[changed] += np.square(slope).mean(1)
        w[changed] -= np.float32(rate) * slope / np.sqrt(self.slopes[changed])[:, None]
        return changed

    def learn(self, texts: Iterator[tuple[np.ndarray, np.ndarray]], rate: float, seed: list[int]) -> np.ndarray:
        """One step for every ``BATCH`` tokens of ``texts``, pairs as ``step`` takes them; returns each row's changes."""
        rng, times = np.random.default_rng(seed), np.zeros(len(self.weights), np.int64)
        for before, words in texts:
            order = rng.permutation(len(words))
            for start in range(0, len(words), BATCH):
                some = order[start : start + BATCH]
                times[self.step(before[some], words[some], rate, rng)] += 1
        return times

    def log10(self, words: np.ndarray, before: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The log10 probability of each word; ``before`` gives the words before the tokens at some positions."""
        found = np.zeros(len(words))
        # Tokens of a group are scored together.
        order = np.argsort(words // self.group_size, kind="stable")
        (first_word, _, _), (first_group, size, groups) = self.levels
        for start in range(0, len(words), SCORED_AT_ONCE):
            some = order[start : start + SCORED_AT_ONCE]
            state, own = self._state(self.weights[before(some)]), words[some]
            group = own // size
            found[some] = _share(state @ self.weights[first_group : first_group + len(groups)].T, group)
            cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                low = group[a] * size
                members = self.weights[first_word + low : first_word + min(low + size, self.n_words)]
                found[some[a:b]] += _share(state[a:b] @ members.T, own[a:b] - low)
        return found / math.log(10)


def _share(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The log probability of one column in each row of scores."""
    scores -= scores.max(1, keepdims=True)
    return scores[np.arange(len(own)), own] - np.log(np.exp(scores).sum(1))
