"""Finding benchmark items in documents, copied exactly or with edits.

Texts are compared as characters, with one space between words. A random walk
over a window turns edit distance into Hamming distance: at each step it notes
the character it stands on and moves on or stays, as a random bit of that
character and step says. The notes of short walks make keys. Items and
documents have a walk from each of their words, so an item is met by as many
keys as it has words. A few of them outlive edits anywhere in the item, even
where every other word is changed. A place where enough of an item's keys
agree, at about the right distances, is held against the whole item: the exact
edit distance decides.

Benchmarks are a given set of queries. They are taken in blocks of bounded
size, each broadcast and held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.llm.arrays import Words, slices, utf8

# Steps of a walk; it covers about half as many bytes.
STEPS = 24
# Picks the random bits. Walks differ in how far they get over frequent letters: those that stay
# behind meet by chance, those that run ahead lose edited items. This one finds 95 % at 14 % edits.
WALK = 2
# An item's keys count together if edits shift them by less than this many bytes.
DRIFT = 64
BLOCK_BYTES = 4_000_000
NOT_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())


def edit_distance_within(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where that part ends.

    A column of the distance table is kept as bits of two integers.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    up, down, distance = full, 0, size
    best = (size, 0)
    for end, c in enumerate(text, 1):
        same = at.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & full, falls << 1 & full
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


class _Texts:
    """The words of many texts in lower case, each with one space behind it, as one run of bytes."""

    def __init__(self, column: pa.Array):
        data, offsets = utf8(column)
        words = Words(data, offsets, NOT_WORDS)
        sizes = words.ends - words.starts + 1
        ends = np.cumsum(sizes)
        self.starts = ends - sizes
        self.row = np.repeat(np.arange(len(column)), np.diff(words.bounds))
        # Where each text begins and ends in the run.
        self.bounds = np.concatenate([[0], ends])[words.bounds]
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(self.starts - words.starts, sizes)
        self.data = _LOWER[np.append(data, 32)[within]]
        self.data[ends - 1] = 32

    def keys(self, steps: int) -> np.ndarray:
        """The notes of a walk from the start of each word."""
        data = np.concatenate([self.data, np.full(steps, 32, np.uint8)])
        moves = (np.random.default_rng(WALK).random((steps, 256)) < 0.5).astype(np.uint8)
        at, notes = self.starts.copy(), np.zeros(len(self.starts), np.uint64)
        for step in range(steps):
            here = data[at]
            notes ^= here
            notes *= np.uint64(0x9E3779B97F4A7C15)
            at += moves[step][here]
        return notes ^ (notes >> np.uint64(32))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Matcher:
    """Finds a block of items in texts. ``tolerance`` is the share of an item's characters that edits may change."""

    def __init__(self, items: list[tuple[int, str]], tolerance: float):
        self.tolerance = tolerance
        self.items = [(i, " ".join(words_of(t))) for i, t in items]
        found = _Texts(pa.array([t for _, t in items], pa.string()))
        sizes, words = np.diff(found.bounds), np.bincount(found.row, minlength=len(items))
        # Short items are met by shorter walks, so that one fits in them, and by any one of their keys.
        steps = np.array([STEPS if n >= 2 * STEPS else 1 << max(int(n) // 2, 1).bit_length() - 1 for n in sizes], np.int64)
        self.needed = np.where(sizes < 2 * STEPS, 1, 2)
        self.tables = []
        for kind in np.unique(steps[words > 0]).tolist():
            own = np.flatnonzero(steps[found.row] == kind)
            keys = found.keys(kind)[own]
            own, keys = own[np.argsort(keys)], np.sort(keys)
            likely = np.zeros(1 << 20, bool)
            likely[keys & np.uint64(len(likely) - 1)] = True
            self.tables.append((kind, likely, keys, found.row[own], found.starts[own] - found.bounds[found.row[own]]))

    def _places(self, texts: _Texts) -> set[tuple[int, int, int]]:
        """``(row, item, begin)`` wherever enough keys of an item agree; it begins less than ``DRIFT`` bytes later."""
        places = set()
        for steps, likely, keys, member, within in self.tables:
            own = texts.keys(steps)
            at = np.flatnonzero(likely[own & np.uint64(len(likely) - 1)])
            low, high = np.searchsorted(keys, own[at]), np.searchsorted(keys, own[at], side="right")
            times = high - low
            place = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            at = np.repeat(at, times)
            begin = texts.starts[at] - within[place]
            for shift in (0, DRIFT // 2):
                stretch = (begin + shift) // DRIFT
                order = np.lexsort((within[place], stretch, member[place], texts.row[at]))
                hits = np.stack([texts.row[at], member[place], stretch, within[place]])[:, order]
                changed = np.diff(hits, prepend=-1) != 0
                group = np.flatnonzero(changed[:3].any(0))
                if len(group):
                    counts = np.add.reduceat(changed.any(0).astype(np.int64), group)
                    enough = hits[:3, group[counts >= self.needed[hits[1, group]]]]
                    places.update((r, m, s * DRIFT - shift) for r, m, s in enough.T.tolist())
        return places

    def matches(self, column: pa.Array) -> list[tuple[int, int, int]]:
        """``(row, item id, edits)`` for every item found in a text."""
        texts = _Texts(column)
        best: dict[tuple[int, int], int] = {}
        for row, member, begin in sorted(self._places(texts)):
            identity, item = self.items[member]
            size = len(item.encode())
            spare = DRIFT + int(self.tolerance * size)
            if best.get((row, identity)) == 0:
                continue
            first, last = max(begin - spare, int(texts.bounds[row])), min(begin + size + DRIFT + spare, int(texts.bounds[row + 1]))
            around = texts.data[first:last].tobytes().decode(errors="ignore")
            edits = 0 if item in around else edit_distance_within(item, around)[0]
            if edits <= self.tolerance * len(item):
                best[row, identity] = min(edits, best.get((row, identity), edits))
        return [(r, i, e) for (r, i), e in best.items()]


def words_of(text: str) -> list[str]:
    """Lower-case words as they are compared: runs of letters, digits and non-ASCII characters."""
    return [w for w in text.translate(_BLANKED).split(" ") if w]


_BLANKED = {b: " " for b in NOT_WORDS} | {b: b + 32 for b in range(65, 91)}


def matchers(benchmark: DataFrame, tolerance: float) -> Iterator[Matcher]:
    """Matchers for all items of ``item_id, text``, one block of them at a time."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield Matcher([(r.item_id, r.text) for r in own], tolerance)


def find_items(docs: DataFrame, benchmark: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Which benchmark items stand in which documents: ``doc_id, item_id, edits``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Case, punctuation and white space do
    not count. ``edits`` is the least number of character edits that turn the
    item into a part of the document, at most ``tolerance`` of the item's
    length. Null texts and items without words match nothing. A repeated
    document row gives its matches again.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch):
                    matches = shared.value.matches(rows.column("text"))
                    row, item, edits = (pa.array([m[k] for m in matches], pa.int64()) for k in range(3))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(row), item, edits], ["doc_id", "item_id", "edits"]
                    )

        return run

    for matcher in matchers(benchmark, tolerance):
        found = found.union(texts.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(matcher)), schema))
    return found


def holds_item(benchmark: DataFrame, text: Column, tolerance: float = 0.15) -> Column:
    """Whether a text holds any benchmark item; false for a null text."""
    held = F.lit(False)
    for matcher in matchers(benchmark, tolerance):
        held = held | F.arrow_udf(_looks(benchmark.sparkSession.sparkContext.broadcast(matcher)), "boolean")(text)
    return held


def _looks(shared):
    def look(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), bool)
        done = 0
        for rows in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            found[[done + m[0] for m in shared.value.matches(rows.column("text"))]] = True
            done += rows.num_rows
        return pa.array(found)

    return look
