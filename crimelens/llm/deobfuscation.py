"""Restoring disguised words: a noisy channel decoded by the Viterbi algorithm.

A disguised word has letters replaced by look-alike signs (``1d10t``), set
apart (``i d i o t``, ``i.d.i.o.t``) or repeated (``idiooot``). Each sign it is
written with may stand for several strings, at a cost. The decoder picks the
reading that is likeliest under a trigram model of characters.
"""

from __future__ import annotations

import numpy as np

from crimelens.llm.arrays import Words

# Signs and the letters they stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
SEPARATORS = " .-_*"
SPACED_LETTERS = 4

# Characters the model tells apart: a word boundary, a-z, and all others as one.
SYMBOLS = 28
_SYMBOL = np.full(256, 27)
_SYMBOL[list(b" \t\n\x0b\x0c\r")] = 0
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in LOOK_ALIKES]] = True
_BETWEEN = np.zeros(256, bool)
_BETWEEN[list(SEPARATORS.encode())] = True


def trigram_counts(data: np.ndarray) -> np.ndarray:
    """How often each three characters follow one another, as one row of SYMBOLS**3 counts."""
    symbols = np.concatenate([[0], _SYMBOL[data], [0]])
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    return np.bincount(codes, minlength=SYMBOLS**3)


def character_model(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of a character after two others, smoothed by shorter contexts."""
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
    two, one = three.sum(0), three.sum((0, 1))
    one = (one + 1) / (one.sum() + SYMBOLS)
    two = (two + 5 * one) / (two.sum(-1, keepdims=True) + 5)
    return np.log((three + 5 * two) / (three.sum(-1, keepdims=True) + 5))


def _readings(sign: str, times: int) -> list[tuple[str, float]]:
    """What a run of one sign may stand for, with costs."""
    found = []
    if sign in SEPARATORS:
        found += [("", 0.5), (" ", 2.0)]
    if sign in LOOK_ALIKES:
        found += [(x * n, 0.5 + n - 1) for x in LOOK_ALIKES[sign] for n in {1, min(times, 2)}]
    if sign not in SEPARATORS:
        own = 4.0 if sign in LOOK_ALIKES else 0.0
        found += [(sign * min(times, 2), own + (times > 2)), *([(sign, own + 0.5)] if times > 1 else [])]
    return found


def decode(text: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised stretch of text."""
    text = text.lower()
    paths = {(0, 0): (0.0, "")}
    at = 0
    while at < len(text):
        end = at
        while end < len(text) and text[end] == text[at]:
            end += 1
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for (far, near), (score, read) in paths.items():
            for reading, cost in _readings(text[at], end - at):
                a, b, total = far, near, score - cost
                for c in reading:
                    symbol = int(_SYMBOL[ord(c)]) if ord(c) < 256 else SYMBOLS - 1
                    total += model[a, b, symbol]
                    a, b = b, symbol
                if (a, b) not in reached or total > reached[a, b][0]:
                    reached[a, b] = (total, read + reading)
        paths, at = reached, end
    return max((score + model[a, b, 0], read) for (a, b), (score, read) in paths.items())[1]


def disguised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the texts hold stretches that look disguised: starts and ends, in order, not overlapping."""
    words = Words(data, offsets)
    if not len(words.starts):
        return words.starts, words.ends
    letter, sign = _LETTER[data], _SIGN[data]
    odd = np.zeros(len(data) + 1, np.int64)
    marks = odd[1:]
    marks[:-1] += (sign[:-1] & letter[1:]) | (letter[:-1] & _DIGIT[data][1:])
    folded = data | 32
    marks[:-2] += letter[2:] & (folded[:-2] == folded[1:-1]) & (folded[1:-1] == folded[2:])
    marks[:-3] += letter[:-3] & letter[2:-1] & _BETWEEN[data][1:-2] & _BETWEEN[data][3:]
    np.cumsum(marks, out=marks)
    # Marks look ahead, so one near a word's end may belong to the next; a needless decoding does no harm.
    flagged = odd[words.ends] > odd[words.starts]

    # Runs of single letters.
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    lone = (words.ends - words.starts == 1) & letter[words.starts]
    joins = np.zeros(len(lone) + 1, bool)
    joins[1:-1] = lone[1:] & lone[:-1] & (row[1:] == row[:-1]) & (words.starts[1:] - words.ends[:-1] == 1)
    first = np.flatnonzero(lone & ~joins[:-1])
    last = np.flatnonzero(lone & ~joins[1:])
    long = last - first + 1 >= SPACED_LETTERS
    first, last = first[long], last[long]
    flagged &= ~lone
    single = np.flatnonzero(flagged)
    starts = np.concatenate([words.starts[single], words.starts[first]])
    ends = np.concatenate([words.ends[single], words.ends[last]])
    order = np.argsort(starts)
    return starts[order], ends[order]


class Restorer:
    """Texts with their disguised stretches decoded; remembers what it has decoded."""

    MEMORY = 100_000

    def __init__(self, model: np.ndarray):
        self.model = model
        self.known: dict[bytes, bytes] = {}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = disguised(data, offsets)
        if not len(starts):
            return data, offsets
        raw, parts, at = data.tobytes(), [], 0
        growth = np.zeros(len(starts), np.int64)
        for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
            piece = raw[a:b]
            read = self.known.get(piece)
            if read is None:
                if len(self.known) >= self.MEMORY:
                    self.known.clear()
                read = self.known[piece] = decode(piece.decode(errors="replace"), self.model).encode()
            parts += [raw[at:a], read]
            growth[i] = len(read) - len(piece)
            at = b
        parts.append(raw[at:])
        grown = np.concatenate([[0], np.cumsum(growth)])
        return np.frombuffer(b"".join(parts), np.uint8), offsets + grown[np.searchsorted(starts, offsets)]
