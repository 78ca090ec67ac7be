"""Removing long byte strings that occur more than once anywhere in a corpus.

A string of ``length`` bytes counts as repeated if it starts at two or more
places, in one document or in two. Every byte it covers is removed; strings
are judged on the input, not on what is left of it.

The suffixes to compare are dealt out by content. Each ``length``-byte string
has an anchor, its ``ANCHOR_BYTES``-byte piece of least hash, so equal strings
have equal anchors, and neighbouring strings mostly share one. That gives
segments: runs of starts with one anchor. Segments whose anchor occurs once
hold no repeat. Where all segments of an anchor are the same text, all their
strings are repeats. What remains are the edges of repeats: their text is
gathered by anchor, its suffixes are sorted with a difference cover, and
neighbours in that order are compared byte by byte.

An anchor with more than ``MAX_VARIANTS`` different texts is too much for one
task. Its strings are counted one by one instead, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.llm.arrays import StretchHashes, moving_minimum, slices, utf8
from crimelens.llm.suffix_order import repeated_starts
from crimelens.llm.tables import row_keys, stored

ANCHOR_BYTES = 64
MAX_VARIANTS = 4_000
# Bytes whose suffixes are sorted at once; a single anchor may need more.
SORT_BYTES = 300_000

_LOW = np.uint64(0xFFFFFFFF)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64, copy=False).view(np.int64))


def _segments(length: int):
    """Cut texts into runs of starts whose strings share an anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                data, offsets = utf8(rows.column("text"))
                hashes = StretchHashes(data)
                pieces = hashes.of_length(ANCHOR_BYTES)
                # The least hash wins, the leftmost of equals: both follow from the string alone.
                places = (pieces & ~_LOW) | np.arange(len(pieces), dtype=np.uint64)
                anchors = (moving_minimum(places, length - ANCHOR_BYTES + 1) & _LOW).astype(np.int64)
                row = np.repeat(np.arange(rows.num_rows), np.diff(offsets))[: len(anchors)]
                inside = np.arange(len(anchors)) + length <= offsets[1:][row]
                starts = np.flatnonzero(inside)
                if not len(starts):
                    continue
                changes = (np.diff(anchors[starts]) != 0) | (np.diff(row[starts]) != 0)
                first = np.concatenate([[0], np.flatnonzero(changes) + 1])
                counts = np.diff(np.concatenate([first, [len(starts)]]))
                first = starts[first]
                owner = pa.array(row[first])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("row_id").take(owner),
                        rows.column("row_hash").take(owner),
                        pa.array(first - offsets[row[first]]),
                        pa.array(counts.astype(np.int32)),
                        _long(pieces[anchors[first]]),
                        _long(hashes.of(first, first + counts + length - 1)),
                    ],
                    ["row_id", "row_hash", "start", "starts", "anchor", "content"],
                )

    return cut


def _edge_texts(length: int):
    """The text of the listed segments; for crowded anchors the hash of each string instead."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row_id", "row_hash", "start", "anchor", "body"]
        for batch in batches:
            for rows in slices(batch):
                data, offsets = utf8(rows.column("text"))
                listed = rows.column("segments")
                owner = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
                start, starts, anchor, crowded = (
                    listed.flatten().field(k).to_numpy(zero_copy_only=False)
                    for k in ("start", "starts", "anchor", "crowded")
                )
                at = offsets[owner] + start
                few = np.flatnonzero(~crowded)
                raw = data.tobytes()
                texts = [raw[at[i] : at[i] + starts[i] + length - 1] for i in few]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("row_id").take(pa.array(owner[few])),
                        rows.column("row_hash").take(pa.array(owner[few])),
                        pa.array(start[few].astype(np.int64)),
                        pa.array(anchor[few]),
                        pa.array(texts, pa.binary()),
                    ],
                    names,
                )
                if crowded.any():
                    many = np.flatnonzero(crowded)
                    step = np.concatenate([np.arange(starts[i]) for i in many])
                    many = np.repeat(many, starts[many])
                    begin = at[many] + step
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("row_id").take(pa.array(owner[many])),
                            rows.column("row_hash").take(pa.array(owner[many])),
                            pa.array((start[many] + step).astype(np.int64)),
                            _long(StretchHashes(data).of(begin, begin + length)),
                            pa.nulls(len(many), pa.binary()),
                        ],
                        names,
                    )

    return read


def _sorted_repeats(length: int):
    """Sort the suffixes of segments, which come ordered by anchor, and yield the repeated stretches."""

    def found(rows: pa.RecordBatch) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in rows.column("body").to_pylist()], np.int64)
        text = np.frombuffer(b"".join(rows.column("body").to_pylist()), np.uint8)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.flatnonzero(np.arange(len(text)) + length <= begins[1:][owner])
        starts = starts[repeated_starts(text, starts, length)]
        first = np.ones(len(starts), bool)
        first[1:] = (np.diff(starts) != 1) | (np.diff(owner[starts]) != 0)
        runs = np.flatnonzero(first)
        lasts = np.concatenate([runs[1:], [len(starts)]])[: len(runs)] - 1
        own = owner[starts[runs]]
        shift = rows.column("start").to_numpy()[own] - begins[own]
        return pa.RecordBatch.from_arrays(
            [
                rows.column("row_id").take(pa.array(own)),
                rows.column("row_hash").take(pa.array(own)),
                pa.array(starts[runs] + shift),
                pa.array(starts[lasts] + shift + length),
            ],
            ["row_id", "row_hash", "start", "end"],
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1, [len(anchors)]])
            sizes = np.concatenate([[0], np.cumsum([len(x) for x in batch.column("body").to_pylist()])])
            taken = 0
            for i, edge in enumerate(edges[:-1]):
                whole = size + sizes[edge] - sizes[taken]
                new = edge or not held or held[-1].column("anchor")[-1].as_py() != anchors[0]
                if new and whole >= SORT_BYTES:
                    held.append(batch.slice(taken, edge - taken))
                    yield found(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                    held, size, taken = [], 0, edge
            if taken < len(anchors):
                held.append(batch.slice(taken))
                size += sizes[-1] - sizes[taken]
        if held:
            yield found(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    return sort


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """The repeated stretches of each text: ``row_id, row_hash, start, end`` in bytes.

    ``docs`` has ``row_id``, ``row_hash`` and ``text``. Spans may overlap.
    """
    segments = stored(
        docs.mapInArrow(
            _segments(length),
            "row_id long, row_hash long, start long, starts int, anchor long, content long",
        ),
        "segments",
    )
    anchors = stored(
        segments.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("edge"))
        .where("n > 1")
        .drop("n"),
        "anchors",
    )
    shared = stored(segments.join(anchors, "anchor"), "shared")
    stretch = ["row_id", "row_hash", "start", (F.col("start") + F.col("starts") + F.lit(length - 1)).alias("end")]
    alike = shared.where("not edge").select(*stretch)

    edges = shared.where("edge")
    variants = stored(
        edges.groupBy("anchor", "content").agg(
            F.count("*").alias("n"), F.min(F.struct("row_id", "row_hash", "start", "starts")).alias("one")
        ),
        "variants",
    )
    copies = edges.join(variants.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select(*stretch)

    crowds = variants.groupBy("anchor").agg((F.count("*") > MAX_VARIANTS).alias("crowded"))
    listed = (
        variants.join(crowds, "anchor")
        .groupBy("one.row_id", "one.row_hash")
        .agg(F.collect_list(F.struct("one.start", "one.starts", "anchor", "crowded")).alias("segments"))
    )
    texts = stored(
        docs.dropDuplicates(["row_id", "row_hash"])
        .join(listed, ["row_id", "row_hash"])
        .mapInArrow(_edge_texts(length), "row_id long, row_hash long, start long, anchor long, body binary"),
        "edges",
    )
    by_sorting = (
        texts.where("body is not null")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_sorted_repeats(length), "row_id long, row_hash long, start long, end long")
    )
    single = texts.where("body is null").drop("body")
    often = stored(single.groupBy("anchor").count().where("count > 1").select("anchor"), "frequent")
    by_counting = single.join(often, "anchor").select(
        "row_id", "row_hash", "start", (F.col("start") + length).alias("end")
    )
    return alike.union(copies).union(by_sorting).union(by_counting)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            kept, removed = [], []
            for text, spans in zip(rows.column("text"), rows.column("spans"), strict=True):
                raw = (text.as_py() or "").encode()
                merged: list[list[int]] = []
                if spans.is_valid:
                    ends = spans.values.field("end").to_numpy()
                    begins = spans.values.field("start").to_numpy()
                    for i in np.argsort(begins):
                        if merged and begins[i] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], int(ends[i]))
                        else:
                            merged.append([int(begins[i]), int(ends[i])])
                edges = [0, *(x for span in merged for x in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array([len(k) + sum(s["end"] - s["start"] for s in r) for k, r in zip(kept, removed, strict=True)], pa.int64()),
                    pa.array(kept, pa.binary()),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                ["doc_id", "n_bytes", "kept", "removed"],
            )


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_bytes`` of the text, ``kept`` (the bytes
    left, which may start or end within a character) and ``removed`` (maximal
    removed runs as byte positions, in order). A null text counts as empty;
    ids may be null or repeated. Rows with the same id and text count as two
    occurrences.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"length must be at least {ANCHOR_BYTES}, got {length}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *row_keys())
    spans = (
        repeated_spans(texts.select("row_id", "row_hash", "text"), length)
        .groupBy("row_id", "row_hash")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return texts.join(spans, ["row_id", "row_hash"], "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
    )
