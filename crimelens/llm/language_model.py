"""Scoring text with a log-bilinear language model.

The model predicts each word from the three before it. Its vocabulary holds the
words that occur at least ``N ** (2/3) / 64`` times in ``N`` training tokens. It
grows with the text, to at most ``64 * N ** (1/3)`` words: slowly enough that the
weights which tasks exchange stay a small part of the text they read. Every
other word is represented by its shape; within a shape, words have their share
of the training count, some of it kept for unseen words. The two parts make a
normalised probability for every word.

Training reads every training token once, in ``ROUNDS`` rounds over different
documents. In a round all tasks start from the same weights and learn from
their own texts; each weight then becomes the mean over the tasks that changed
it. Only weights pass through Spark's driver, never text.

Words of the vocabulary, and those that make up more than ``HEAD_SHARE`` of the
training text, are looked up in a broadcast table. All other words meet their
counts in a join, in which no key is frequent.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.llm.arrays import Words, mix, slices, utf8
from crimelens.llm.log_bilinear import CONTEXT, WIDTH, LogBilinear
from crimelens.llm.tables import stored

SHAPES = 36
HEAD_SHARE = 1e-5
# The token that ends every document, in the place of a word's hash.
END = np.uint64(1)

ROUNDS, RATE = 4, 0.3


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shape of all tokens, an end after each row's words, and the rows' offsets."""
    data, offsets = utf8(column)
    words = Words(data, offsets)
    size = np.searchsorted([4, 6, 8, 10, 13], words.ends - words.starts, side="right")
    last = data[words.ends - 1] if len(words.starts) else np.zeros(0, np.uint8)
    close = np.where((last == 44) | (last == 46), 1, np.where(last < 65, 2, 0))
    high = np.concatenate([[0], np.cumsum(data > 127)])
    shape = (size * 3 + close) * 2 + (high[words.ends] > high[words.starts])
    rows = np.arange(len(offsets) - 1)
    at = np.arange(len(shape)) + np.repeat(rows, np.diff(words.bounds))
    bounds = words.bounds + np.arange(len(offsets))
    hashes, shapes = np.full(bounds[-1], END), np.zeros(bounds[-1], np.int64)
    hashes[at], shapes[at] = words.hashes, shape
    return hashes, shapes, bounds


@dataclass
class Head:
    """The frequent words, by hash: training count and number in the model's vocabulary, -1 if only their shape is there."""

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray

    def find(self, hashes: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not here) of each token and its number in the vocabulary, which starts with the shapes."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        here = self.hashes[at] == hashes
        numbers = np.where(here & (self.numbers[at] >= 0), self.numbers[at], shapes)
        return np.where(here, self.counts[at], 0), numbers


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            hashes, shapes, _ = tokens(rows.column("text"))
            distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(shapes[first].astype(np.int32)), pa.array(counts)],
                ["word", "shape", "n"],
            )


def _before(numbers: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words before the tokens at some positions, nearest first; ends stand before the first."""
    start = bounds[np.searchsorted(bounds, at, side="right") - 1]
    places = at[:, None] - np.arange(1, CONTEXT + 1)
    return np.where(places >= start[:, None], numbers[np.maximum(places, 0)], SHAPES)


_WEIGHTS = [*(f"weight{k}" for k in range(WIDTH + 1)), "slope"]


def _learn(head, model, rate: float, turn: int):
    """Train a copy of the model on a task's texts; its changed weights, times the number of changes."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(model.value)

        def texts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                for rows in slices(batch):
                    hashes, shapes, bounds = tokens(rows.column("text"))
                    numbers = head.value.find(hashes, shapes)[1]
                    yield _before(numbers, bounds, np.arange(len(numbers))), numbers

        times = own.learn(texts(), rate, [turn, TaskContext.get().partitionId()])
        changed = np.flatnonzero(times)
        values = np.column_stack([own.weights[changed], own.slopes[changed]]) * times[changed, None].astype(np.float64)
        columns = [pa.array(changed), pa.array(times[changed]), *(pa.array(np.ascontiguousarray(v)) for v in values.T)]
        yield pa.RecordBatch.from_arrays(columns, ["row", "times", *_WEIGHTS])

    return learn


def train(texts: DataFrame, head, totals: np.ndarray) -> LogBilinear:
    """Fit the model to all ``texts``, each in one of the rounds."""
    model = LogBilinear(totals)
    schema = ", ".join(["row long", "times long", *(f"{w} double" for w in _WEIGHTS)])
    for turn in range(ROUNDS):
        start = texts.sparkSession.sparkContext.broadcast(model)
        learned = (
            texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
            .mapInArrow(_learn(head, start, RATE * (1 - turn / ROUNDS), turn), schema)
            .groupBy("row")
            .agg(F.sum("times").alias("times"), *[F.sum(w).alias(w) for w in _WEIGHTS])
            .toPandas()
        )
        means = learned[_WEIGHTS].to_numpy() / learned[["times"]].to_numpy()
        rows = learned["row"].to_numpy()
        model.weights[rows], model.slopes[rows] = means[:, :-1], means[:, -1]
        start.unpersist()
    return model


def _score(head, model, inside):
    """Per document the sums over frequent tokens, and a row for each other word to be looked up."""
    names = ["row", "doc_id", "held_out", "n_tokens", "word", "shape", "times", "known", "logs", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows in slices(batch):
                hashes, shapes, bounds = tokens(rows.column("text"))
                n, size = rows.num_rows, np.diff(bounds)
                counts, numbers = head.value.find(hashes, shapes)
                owner = np.repeat(np.arange(n), size)
                logs = np.where(counts > 0, np.log10(counts + 0.5), 0.0)
                scores = model.value.log10(numbers, lambda at, numbers=numbers, bounds=bounds: _before(numbers, bounds, at))
                scores += np.where((counts > 0) & (numbers < SHAPES), logs + inside[shapes], 0.0)
                ids = np.arange(row, row + n)
                row += n
                none = np.zeros(n, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids),
                        rows.column("doc_id"),
                        rows.column("held_out"),
                        pa.array(size),
                        pa.array(mix(ids.astype(np.uint64)).view(np.int64)),  # spreads these rows over the join
                        pa.array(none.astype(np.int32)),
                        pa.array(none),
                        pa.array(np.bincount(owner, counts > 0, n).astype(np.int64)),
                        pa.array(np.bincount(owner, logs, n)),
                        pa.array(np.bincount(owner, scores, n)),
                    ],
                    names,
                )
                rare = np.flatnonzero(counts == 0)
                rare = rare[np.lexsort([hashes[rare], owner[rare]])]
                new = np.ones(len(rare), bool)
                new[1:] = (np.diff(hashes[rare]) != 0) | (np.diff(owner[rare]) != 0)
                first = np.flatnonzero(new)
                times = np.diff(np.concatenate([first, [len(rare)]]))
                rare = rare[first]
                m = len(rare)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[owner[rare]]),
                        pa.nulls(m, pa.int64()),
                        pa.nulls(m, pa.bool_()),
                        pa.array(np.zeros(m, np.int64)),
                        pa.array(hashes[rare].view(np.int64)),
                        pa.array(shapes[rare].astype(np.int32)),
                        pa.array(times),
                        pa.array(np.zeros(m, np.int64)),
                        pa.array(np.zeros(m)),
                        pa.array(np.zeros(m)),
                    ],
                    names,
                )

    return score


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all texts with a model that learns from the rows where ``held_out`` is false.

    Takes ``doc_id`` and ``text``; other columns are ignored, and a null text is
    empty. Words are runs of non-blank bytes, the case of A-Z aside; an end
    token follows them. Returns one row per input row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word counts) and ``score``
    (log10 probability under the model). Without training rows both are finite.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    training = texts.where("not held_out").select("text")
    words = stored(
        training.mapInArrow(_count, "word long, shape int, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.min("shape").alias("shape")),
        "word_counts",
    )
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    base = math.log10(train_tokens + 0.5 * (distinct + 1))

    # The end token comes first in the vocabulary, right after the shapes.
    is_end = F.col("word") == int(END)
    known = is_end | (F.col("n") >= max(2.0, train_tokens ** (2 / 3) / 64))
    common = (
        words.where(known | (F.col("n") >= HEAD_SHARE * train_tokens))
        .select("word", "n", known.alias("known"))
        .orderBy(F.desc(is_end), F.desc("known"), F.desc("n"), "word")
        .toPandas()
    )
    known_words = common["known"].to_numpy(bool)
    numbers = np.where(known_words, SHAPES + np.arange(len(common)), -1)
    hashes = common["word"].to_numpy(np.int64, copy=True).view(np.uint64)
    order = np.argsort(hashes)
    # A value above all others keeps the table from being empty.
    found = Head(
        np.append(hashes[order], np.uint64(2**64 - 1)),
        np.append(common["n"].to_numpy(np.int64)[order], 0),
        np.append(numbers[order], -1),
    )
    head = spark.sparkContext.broadcast(found)

    # Of a shape's next words, as many are taken to be unseen as its training words were seen once.
    totals, unseen, inside = np.zeros(SHAPES), np.ones(SHAPES), np.zeros(SHAPES)
    by_shape = words.where(~known).groupBy("shape")
    for r in by_shape.agg(F.sum("n").alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once")).collect():
        totals[r.shape], unseen[r.shape] = r.n, (r.once + 1) / (r.n + 2)
        inside[r.shape] = math.log10((1 - unseen[r.shape]) / (r.n + 0.5 * r.v))
    # Without training rows the end still has its number.
    own_totals = common["n"].to_numpy(np.float64)[known_words] if len(common) else np.zeros(1)
    model = spark.sparkContext.broadcast(train(training, head, np.concatenate([totals, own_totals])))

    parts = texts.mapInArrow(
        _score(head, model, inside),
        "row long, doc_id long, held_out boolean, n_tokens long, word long, shape int, times long, "
        "known long, logs double, score double",
    )
    seen = F.col("n").isNotNull()
    count_log = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    of_shape = [F.element_at(F.lit([*map(float, x)]), F.col("shape") + 1) for x in (inside, np.log10(unseen))]
    return (
        parts.join(words.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("known") + F.when(seen, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("logs") + F.col("times") * count_log).alias("logs"),
            F.sum(F.col("score") + F.col("times") * F.when(seen, count_log + of_shape[0]).otherwise(of_shape[1])).alias("score"),
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("logs") - F.col("n_tokens") * F.lit(base)).alias("base_score"),
            "score",
        )
    )
