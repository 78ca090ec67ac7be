"""Ranked search for a stated set of queries in all documents.

Documents are scored by BM25 in whole numbers. One pass over the texts notes
how often each document holds the terms of the queries. A second pass reads
these notes block by block. Within a block every term has an impact list: its
documents, highest contribution to the score first. A query is answered by
the Best Position Algorithm. It reads the lists of its terms from the top,
looks each document it meets up in the query's other lists, and marks the
positions where it stood there. Up to its best position, the last before the
first unmarked one, a list has nothing new to give, so no document that is
still unseen can score more than the sum of the impacts that follow the best
positions. Once that sum is strictly below the k-th best score, the rest of
the block need not be read. The k-th best score comes from all blocks a task
has read, so later blocks end sooner.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from crimelens.llm.arrays import Words, slices, utf8
from crimelens.llm.tables import stored

# All of ASCII but letters and digits.
NOT_TERMS = bytes(b for b in range(128) if not chr(b).isalnum())

# Queries are searched for together, this many bytes of them at once.
BLOCK_BYTES = 4_000_000

NO_ID = np.iinfo(np.int64).max


class TermNotes:
    """Notes which of the given terms, told by their hashes in ascending order, a document holds."""

    SCHEMA = "doc_id long, n_terms long, terms array<int>, times array<int>"

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self._low(hashes)] = True

    def _low(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & np.uint64((1 << 20) - 1)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield self.note(rows)

    def note(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(*utf8(rows.column("text")), NOT_TERMS)
        n_terms = np.diff(words.bounds)
        at = np.flatnonzero(self.likely[self._low(words.hashes)])
        term = np.searchsorted(self.hashes, words.hashes[at])
        known = self.hashes[np.minimum(term, len(self.hashes) - 1)] == words.hashes[at]
        row = np.repeat(np.arange(rows.num_rows), n_terms)[at[known]]
        pairs, times = np.unique(row * len(self.hashes) + term[known], return_counts=True)
        bounds = np.searchsorted(pairs, np.arange(rows.num_rows + 1) * len(self.hashes)).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.astype(np.int32)))
            for values in (pairs % len(self.hashes), times)
        ]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(n_terms.astype(np.int64)), *lists], ["doc_id", "n_terms", "terms", "times"]
        )


class ImpactList:
    """One term's documents in a block: ``rows`` in ascending order for direct access, ``order`` by falling impact."""

    def __init__(self, rows: np.ndarray, impacts: np.ndarray):
        self.rows, self.impacts = rows, impacts
        self.order = np.argsort(-impacts, kind="stable")
        self.position = np.empty(len(rows), np.int64)
        self.position[self.order] = np.arange(len(rows))


def best_rows(lists: list[ImpactList], n_rows: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block and their scores, among them every row that is one of the ``k`` best and scores ``floor`` or more."""
    scored = np.zeros(n_rows, bool)
    # The last mark stands for the end of a list and is never set.
    marks = [np.zeros(len(one.rows) + 1, bool) for one in lists]
    best = [0] * len(lists)
    found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    depth, step = 0, k
    while lists:
        read = np.concatenate([one.rows[one.order[depth : depth + step]] for one in lists])
        new = np.unique(read[~scored[read]])
        scored[new] = True
        score = np.zeros(len(new), np.int64)
        rest = 0
        for i, one in enumerate(lists):
            at = np.minimum(np.searchsorted(one.rows, new), len(one.rows) - 1)
            held = one.rows[at] == new
            score[held] += one.impacts[at[held]]
            marks[i][one.position[at[held]]] = True
            best[i] += int(np.argmin(marks[i][best[i] :]))
            if best[i] < len(one.rows):
                rest += int(one.impacts[one.order[best[i]]])
        found.append(new)
        scores.append(score)
        total = np.concatenate(scores)
        if len(total) >= k:
            floor = max(floor, int(np.partition(total, len(total) - k)[len(total) - k]))
        if rest < max(floor, 1):
            break
        depth, step = depth + step, 2 * step
    return np.concatenate(found), np.concatenate(scores)


class Searcher:
    """Answers queries, each a list of term numbers, from the notes of many documents."""

    SCHEMA = "query int, doc_id long, score long"

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, all_terms: int, k: int):
        self.queries, self.weights = queries, weights
        self.n_docs, self.all_terms, self.k = n_docs, all_terms, k

    def impacts(self, terms: np.ndarray, times: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        length = 50 + 50 * n_terms * self.n_docs // self.all_terms
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length))

    def _lists(self, batch: pa.RecordBatch) -> dict[int, ImpactList]:
        terms, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "times"))
        n_terms = batch.column("n_terms").to_numpy(zero_copy_only=False)
        sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(batch.num_rows), sizes)
        impacts = self.impacts(terms, times, n_terms[row])
        order = np.argsort(terms, kind="stable")
        present, starts = np.unique(terms[order], return_index=True)
        ends = np.append(starts[1:], len(terms))
        return {int(t): ImpactList(row[order[a:b]], impacts[order[a:b]]) for t, a, b in zip(present, starts, ends)}

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of all batches for each query."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.queries]
        for batch in batches:
            lists = self._lists(batch)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for q, terms in enumerate(self.queries):
                ids_before, scores_before = best[q]
                floor = int(scores_before[-1]) if len(scores_before) == self.k else 0
                rows, scores = best_rows([lists[t] for t in terms if t in lists], batch.num_rows, self.k, floor)
                good = scores >= max(floor, 1)
                if good.any():
                    all_ids = np.concatenate([ids_before, ids[rows[good]]])
                    all_scores = np.concatenate([scores_before, scores[good]])
                    order = np.lexsort((all_ids, -all_scores))[: self.k]
                    best[q] = all_ids[order], all_scores[order]
        query = np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for ids, _ in best])
        doc_id, score = (np.concatenate([b[i] for b in best] or [np.zeros(0, np.int64)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(doc_id, mask=doc_id == NO_ID), pa.array(score)], ["query", "doc_id", "score"]
        )


def _shared(spark, work: Callable) -> Callable:
    """The same function, sent to every executor once."""
    sent = spark.sparkContext.broadcast(work)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from sent.value(batches)

    return run


def _search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    spark = docs.sparkSession
    words = Words(*utf8(pa.array([r.text for r in items], pa.string())), NOT_TERMS)
    hashes = np.unique(words.hashes)
    own = [np.unique(np.searchsorted(hashes, words.hashes[a:b])).tolist() for a, b in zip(words.bounds, words.bounds[1:])]
    notes = stored(docs.mapInArrow(_shared(spark, TermNotes(hashes)), TermNotes.SCHEMA), "term-notes")

    n_docs, all_terms = notes.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(hashes), np.int64)
    for r in notes.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holders], np.int64)

    search = _shared(spark, Searcher(own, weights, n_docs, max(all_terms, 1), k))
    found = notes.where(F.size("terms") > 0).mapInArrow(search, Searcher.SCHEMA)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = spark.createDataFrame([(q, r.item_id) for q, r in enumerate(items)], "query int, item_id long")
    best = found.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Terms are runs of ASCII letters and
    digits and of all non-ASCII characters; only A-Z are folded to lower
    case. A term counts once in a query, however often it stands there.
    Documents that score 0 are left out, so a query may have fewer than ``k``
    documents, or none. Equal scores are ranked by ascending ``doc_id``, null
    last. Null and empty texts have no terms. A repeated document takes a
    rank for each row; repeated rows of ``items`` are searched for once.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES)
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if rows:
            found = found.union(_search_block(texts, rows, k))
    return found
