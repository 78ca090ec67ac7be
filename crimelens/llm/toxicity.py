"""Scoring documents for toxicity after restoring disguised words.

Labelled documents show which words and word beginnings mark toxic text.
Their log-odds are the evidence that a logistic model turns into a score. All
texts are scored as restored by a noisy-channel decoder, whose character
model counts all documents and, as much again, the marker words: what is
disguised is likelier to be one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.llm.arrays import Words, slices, utf8
from crimelens.llm.deobfuscation import SYMBOLS, Restorer, character_model, trigram_counts

# Most labelled documents that are used, taken by the hash of their ids.
LABELLED_ROWS = 20_000
# Word beginnings of these lengths count as markers too, for families of words.
BEGINNINGS = (4, 5, 6, 7)
MARKERS = 5_000

NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_RUNS = r"[a-z\x{80}-\x{10FFFF}]+"


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS**3, np.int64)
    for batch in batches:
        for rows in slices(batch):
            total += trigram_counts(utf8(rows.column("text"))[0])
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["code", "n"])


def hashed(strings: list[str]) -> np.ndarray:
    data, offsets = utf8(pa.array(strings, pa.string()))
    return Words(data, offsets, b"").stretches.of(offsets[:-1], offsets[1:])


class ToxicityModel:
    """Scores texts between 0 and 1. Markers ending in a blank are whole words, others beginnings."""

    def __init__(self, markers: list[str], odds: np.ndarray, characters: np.ndarray):
        self.characters = characters
        whole = np.array([m.endswith(" ") for m in markers], bool)
        hashes = hashed([m.rstrip(" ") for m in markers])
        self.tables = []
        for kind in (whole, ~whole):
            order = np.argsort(hashes[kind])
            self.tables.append((np.append(hashes[kind][order], np.uint64(2**64 - 1)), np.append(odds[kind][order], 0.0)))
        self.weights = np.array([-2.0, 0.0, 0.0, 0.0])

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "restore"}

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Per text: one, its strongest marker, the sum of all and their share of the words."""
        if "restore" not in self.__dict__:
            self.restore = Restorer(self.characters)
        data, offsets = self.restore(*utf8(column))
        words = Words(data, offsets, NOT_LETTERS)
        odds = np.zeros(len(words.starts))
        sizes = words.ends - words.starts
        for size in (0, *BEGINNINGS):
            some = np.flatnonzero(sizes >= size)
            hashes = words.stretches.of(words.starts[some], words.starts[some] + size) if size else words.hashes
            table, values = self.tables[size > 0]
            at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
            odds[some] = np.maximum(odds[some], np.where(table[at] == hashes, values[at], 0.0))
        n = len(offsets) - 1
        row = np.repeat(np.arange(n), np.diff(words.bounds))
        strongest = np.zeros(n)
        np.maximum.at(strongest, row[odds > 0], odds[odds > 0])
        total = np.bincount(row, odds, n)
        return np.column_stack([np.ones(n), strongest, np.log1p(total), total / np.sqrt(1 + np.diff(words.bounds))])

    def fit(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton's method with a small ridge."""
        weights, ridge = np.zeros(evidence.shape[1]), np.diag([1e-3] + [0.1] * (evidence.shape[1] - 1))
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
            slope = evidence.T @ (toxic - chance) - ridge @ weights
            curve = (evidence * (chance * (1 - chance) + 1e-9)[:, None]).T @ evidence + ridge
            weights = weights + np.clip(np.linalg.solve(curve, slope), -3, 3)
        self.weights = weights

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(column) @ self.weights, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, learn: Column) -> ToxicityModel:
    """Learn from the labelled documents for which ``learn`` holds (a condition on ``doc_id``).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. Rows without an id, text or label are left out here; a document
    with several labels is toxic if one of them says so.
    """
    chosen = (
        labels.where(learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(LABELLED_ROWS)
    )
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_RUNS), F.lit(0)))
    begin = [_beginnings("words", n) for n in BEGINNINGS]
    marks = F.array_distinct(F.concat(F.transform("words", lambda w: F.concat(w, F.lit(" "))), *begin))
    toxic = F.col("toxic").cast("long")
    counted = (
        texts.select("toxic", words.alias("words"))
        .select("toxic", F.explode(marks).alias("mark"))
        .groupBy("mark")
        .agg(F.sum(toxic).alias("bad"), F.count("*").alias("n"))
    )
    bad, n = texts.agg(F.coalesce(F.sum(toxic), F.lit(0)), F.count("*")).first()
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (n - bad + 1))
    markers = (
        counted.where(F.col("mark").isNotNull() & (F.col("bad") >= max(2, 0.004 * bad)))
        .withColumn("odds", odds)
        .where("odds > 3")
        .orderBy(F.desc("odds"), "mark")
        .limit(MARKERS)
        .toPandas()
    )

    letters = docs.select("text").mapInArrow(_trigrams, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    letters = letters.toPandas()
    counts = np.zeros(SYMBOLS**3)
    counts[letters["code"].to_numpy(np.int64)] = letters["n"]
    whole = markers[markers["mark"].str.endswith(" ")] if len(markers) else markers
    likely = np.zeros(SYMBOLS**3)
    for mark, times in zip(whole["mark"], whole["bad"], strict=True):
        likely += times * trigram_counts(np.frombuffer(f" {mark}".encode(), np.uint8))
    if likely.sum():
        counts += likely * (counts.sum() / likely.sum())

    model = ToxicityModel(markers["mark"].tolist(), markers["odds"].to_numpy(float), character_model(counts))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = model.evidence(rows.column("text"))
                columns = [pa.array(found[:, i]) for i in range(found.shape[1])]
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), *columns], ["toxic", "a", "b", "c", "d"])

    measured: pd.DataFrame = (
        texts.select("text", F.col("toxic").cast("double").alias("toxic"))
        .mapInArrow(measure, "toxic double, a double, b double, c double, d double")
        .toPandas()
    )
    model.fit(measured[["a", "b", "c", "d"]].to_numpy(float), measured["toxic"].to_numpy(float))
    return model


def _beginnings(words: str, size: int) -> Column:
    """The first ``size`` bytes of each word that has as many; null where they end within a character."""

    def begin(word: Column) -> Column:
        first = F.substring(F.encode(word, "UTF-8"), 1, size).cast("string")
        return F.when(F.is_valid_utf8(first), first)

    return F.transform(F.filter(words, lambda word: F.octet_length(word) >= size), begin)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The toxicity of a text between 0 and 1; a null text is scored as empty."""

    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        scores = [model.score(rows.column("text")) for rows in slices(batch)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return F.arrow_udf(score, "double")(text)
