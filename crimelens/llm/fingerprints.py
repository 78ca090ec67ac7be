"""Fingerprints of documents from closed syncmers.

A closed syncmer is a string of ``SIZE`` characters whose least inner string of
``INNER`` characters stands at its start or end. Whether it is one depends on
nothing around it, so an edit changes only the anchors it touches. A
fingerprint holds the hashes of all anchors in text order. Two fingerprints are
as alike as the anchors they share in the same order are many.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.arrays import mix, moving_minimum, slices
from crimelens.llm.tables import row_keys

SIZE, INNER = 12, 4


def _strings(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each string of ``size`` characters, by its start."""
    n = max(0, len(codes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    return mix(total)


def anchors(texts: list[str]) -> list[np.ndarray]:
    """Each text's anchors: 32-bit hashes in text order. A text without syncmers is its own anchor."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    inner = _strings(codes, INNER)
    least = moving_minimum(inner, SIZE - INNER + 1)
    n = len(least)
    places = np.flatnonzero((inner[:n] == least) | (inner[SIZE - INNER :][:n] == least))
    hashes = (_strings(codes, SIZE)[places] >> np.uint64(32)).astype(np.uint32)
    low = np.searchsorted(places, edges[:-1])
    high = np.maximum(low, np.searchsorted(places, edges[1:] - SIZE, side="right"))
    found = []
    for text, a, b in zip(texts, low, high, strict=True):
        own = hashes[a:b]
        if not len(own) and text:
            own = np.frombuffer(hashlib.sha256(text.encode("utf-8", "replace")).digest()[:4], "<u4")
        found.append(own)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the anchors of the longest common subsequence, over all; 1 for two without anchors."""
    total = len(a) + len(b)
    if not total:
        return 1.0
    least = min(len(a), len(b))
    differs = np.flatnonzero(a[:least] != b[:least])
    start = int(differs[0]) if len(differs) else least
    a, b = a[start:], b[start:]
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    places: dict[int, int] = {}
    for i, h in enumerate(b.tolist()):
        places[h] = places.get(h, 0) | 1 << i
    # A row of the table of common subsequences, kept as bits: a zero where the length rises.
    full = (1 << len(b)) - 1
    row = full
    for h in a.tolist():
        met = row & places[h]
        row = (row + met | row - met) & full
    return 2 * (start + len(b) - row.bit_count()) / total


def _text(found: np.ndarray) -> str:
    return b64encode(found.astype(">u4").tobytes()).decode()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by bucket in order; the last of a bucket is a copy of the next bucket's first."""
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held = None
    for batch in batches:
        for rows in slices(batch):
            ids, texts, buckets, copies = (rows.column(k).to_pylist() for k in ("doc_id", "text", "bucket", "copy"))
            texts = [t or "" for t in texts]
            prints = anchors(texts)
            listed = [held] * (held is not None) + [*zip(ids, texts, buckets, copies, prints, strict=True)]
            held = listed[-1]
            pairs = [(x, y) for x, y in zip(listed, listed[1:], strict=False) if not x[3] and x[2] == y[2]]
            edited = []
            for (_, text, *_), (_, following, *_) in pairs:
                third = len(text) // 3
                edited.append(text[: len(text) - third] + following[:third])
            changed = anchors(edited)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([x[0] for x, _ in pairs], pa.int64()),
                    pa.array([len(x[1]) for x, _ in pairs], pa.int64()),
                    pa.array(edited, pa.string()),
                    pa.array([_text(x[4]) for x, _ in pairs], pa.string()),
                    pa.array([_text(e) for e in changed], pa.string()),
                    pa.array([likeness(x[4], e) for (x, _), e in zip(pairs, changed, strict=True)], pa.float64()),
                    pa.array([likeness(x[4], y[4]) for x, y in pairs], pa.float64()),
                ],
                names,
            )


def _with_next(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents in buckets of descending id, each ended by a copy of the document that follows it.

    Bucket limits are taken from the ids first, so a task that is run again
    finds the same rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *row_keys())
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(1, count)] or [0.5]
    limits = rows.agg(F.percentile_approx("row_id", shares, 10_000)).first()[0] or []
    limits = np.unique(np.array(limits, np.int64))

    def place(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, ids.to_numpy()).astype(np.int32))

    bucket = F.arrow_udf(place, "int")(F.col("row_id")).alias("bucket")
    order = F.struct("row_id", "row_hash")
    heads = rows.select(bucket, order.alias("head")).groupBy("bucket").agg(F.max("head").alias("head")).collect()
    heads.sort(key=lambda r: r.bucket)
    # The document after a bucket's last is the first of the bucket below; after the lowest comes the highest.
    after = [(r.head.row_id, r.head.row_hash, heads[(i + 1) % len(heads)].bucket) for i, r in enumerate(heads)]
    copied = spark.createDataFrame(after, "row_id long, row_hash long, above int")
    placed = rows.select("*", bucket).join(F.broadcast(copied), ["row_id", "row_hash"], "left")
    own = F.struct("bucket", F.lit(False).alias("copy"))
    copy = F.struct(F.col("above").alias("bucket"), F.lit(True).alias("copy"))
    return (
        placed.withColumn("to", F.explode(F.when(F.col("above").isNull(), F.array(own)).otherwise(F.array(own, copy))))
        .select("doc_id", "text", "row_id", "row_hash", "to.*")
        .repartition(count, "bucket")
        .sortWithinPartitions("bucket", "copy", F.desc("row_id"), F.desc("row_hash"))
        .select("doc_id", "text", "bucket", "copy")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and, to show how edits and other texts compare, an edited version.

    Takes ``doc_id`` and ``text``; other columns are ignored and a null text is
    empty. In the edited version the last third of the characters is replaced
    by as many from the start of the document with the next lower id; the
    highest follows the lowest. Null ids come last, and equal ids are ordered by a hash of the text.
    Returns ``doc_id``, ``n_chars``, ``edited`` (the text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    return _with_next(docs.sparkSession, docs).mapInArrow(
        _compare,
        "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
