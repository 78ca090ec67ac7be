"""Packing tokenised documents into training sequences with little padding.

Documents are cut into pieces, and the pieces of many documents are shared out
over sequences by Karmarkar-Karp multiway differencing: every piece starts as
a partition of its own, and the two partitions with the largest imbalance are
merged, the fullest window of one onto the emptiest of the other, until one is
left whose windows are nearly equal. If a window exceeds the capacity, the
work is repeated with one more window.

Every task packs the documents it reads, ``WINDOWS`` sequences at a time, so
nothing is shuffled. Sequence numbers hold the task's partition number.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.llm.arrays import slices

WINDOWS = 128
# Pieces of at most this share of a window, so that windows can be filled evenly.
PIECES_PER_WINDOW = 8
# Tokens left free in a window on average, for the windows to differ a little.
SLACK = 10

# How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_encoding(definition: str) -> tiktoken.Encoding:
    """The encoding that a byte-level BPE file of the ``tokenizers`` library defines.

    It gives the ids that library gives, several times as fast. The file writes
    each byte as one printable character: visible Latin-1 characters stand for
    themselves, the other bytes for the characters from 256 on.
    """
    read = json.loads(definition)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in read["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in read["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Share out items over windows so that the sums are nearly equal; returns each window's items."""
    left, right = [-1] * len(sizes), [-1] * len(sizes)
    heap = []
    for item, size in enumerate(sizes):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], nodes[0] = size, item
        heap.append((-size, item, sums, nodes))
    heapq.heapify(heap)
    count = len(sizes)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        merged = np.maximum(nodes, others)
        left += nodes[both].tolist()
        right += others[both].tolist()
        merged[both] = np.arange(len(left) - len(both), len(left))
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), count, sums - sums[-1], merged[order]))
        count += 1
    shares = []
    for node in heap[0][3].tolist() if heap else []:
        items, open_nodes = [], [node] if node >= 0 else []
        while open_nodes:
            node = open_nodes.pop()
            if node < len(sizes):
                items.append(node)
            else:
                open_nodes += [left[node], right[node]]
        shares.append(items)
    return shares


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``; their number rises until all are."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        shares = differencing(sizes, windows)
        if all(sum(sizes[i] for i in items) <= capacity for items in shares):
            return [items for items in shares if items]
        windows += 1


def _pack_documents(definition, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pair_encoding(definition.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        most = max(1, capacity // PIECES_PER_WINDOW)
        # A piece: document id, ids before it, its ids, ids of the document.
        waiting: list[tuple] = []
        waits = 0
        out: list[tuple] = []

        def place(items: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, tokens in items:
                out.append((doc_id, start, len(ids) // 4, ids, tokens, sequence, offset))
                offset += len(ids) // 4
            sequence += 1

        def share(pieces: list[tuple]) -> None:
            for items in pack([len(p[2]) // 4 for p in pieces], capacity):
                place([pieces[i] for i in sorted(items)])

        def batch() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*out, strict=True)) or [[]] * len(kinds)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], COLUMNS)

        full = WINDOWS * (capacity - min(SLACK, capacity - 1))
        for received in batches:
            for rows in slices(received):
                for doc_id, text in zip(*(rows.column(k).to_pylist() for k in ("doc_id", "text")), strict=True):
                    ids = np.array(encoding.encode(text or "", allowed_special="all"), dtype="<u4").tobytes() + end
                    tokens, at = len(ids) // 4, 0
                    while tokens - at >= capacity:
                        place([(doc_id, at, ids[4 * at : 4 * (at + capacity)], tokens)])
                        at += capacity
                    while at < tokens:
                        size = min(most, tokens - at, full - waits)
                        waiting.append((doc_id, at, ids[4 * at : 4 * (at + size)], tokens))
                        at, waits = at + size, waits + size
                        if waits == full:
                            share(waiting)
                            waiting, waits = [], 0
                if out:
                    yield batch()
        if waiting:
            share(waiting)
            yield batch()

    return run


COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id`` and pack them into sequences.

    Takes ``doc_id`` and ``text``; other columns are ignored, a null text is
    empty, and ids may be null or repeated (``sequence_id`` and ``offset`` tell
    pieces apart). Returns one row per piece: ``doc_id``, ``start`` (tokens of
    the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (of the document, end included), ``sequence_id`` and
    ``offset`` in the sequence. ``tokenizer_file`` is a byte-level BPE
    definition for the ``tokenizers`` library, read where this is called.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack_documents(definition, end_id, capacity),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
