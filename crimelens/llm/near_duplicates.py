"""Near-duplicate documents: MinHash signatures joined by Hamming distance.

A document's set holds its distinct word shingles. Documents with one set form
a class. A class is signed with ``VALUES`` MinHash values of ``BITS`` bits, two
of which agree with a probability equal to the sets' similarity.

Signatures are cut into chunks of ``CHUNK`` values. Two signatures that differ
in fewer than ``2 * VALUES / CHUNK`` values have, by the pigeonhole principle,
a chunk with at most one difference. So a class is filed under every chunk
with each one value left out, and all pairs under that distance meet under
some key. A pair at similarity 0.8 meets nowhere with a probability of 1e-6.

Pairs that meet are confirmed on their full sets. A crowded key does not emit
all its pairs. Its members are compared with its head first, the member that
meets the most others under all its keys, which tends to be the text that the
others were made from. Members of a key that are still in different components
after that are filed again, under the rarest shingles of their sets: as many
that two sets without a common one among them cannot be similar enough. So no
link between components is lost, and texts that share only what everyone
shares do not meet again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.llm.arrays import Words, mix, slices, utf8
from crimelens.llm.components import connected
from crimelens.llm.tables import row_keys, stored

VALUES, BITS, CHUNK = 32, 16, 4

_ODD = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_SALT = mix(np.arange(101, 165, dtype=np.uint64))


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, one after another, and the rows' offsets.

    A row with fewer words than a shingle has its whole sequence as one.
    """
    found = Words(*utf8(column))
    hashes, bounds = found.hashes, found.bounds
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    at = np.arange(len(hashes))
    left = bounds[1:][row] - at
    shingles = np.zeros(len(hashes), np.uint64)
    for j in range(words):
        inside = left > j
        shingles[inside] += mix(hashes[at[inside] + j] ^ _SALT[j]) * _ODD[j]
    whole = (left >= words) | (at == bounds[:-1][row])
    shingles, row = mix(shingles[whole]), row[whole]
    edges = np.searchsorted(row, np.arange(len(column) + 1))
    distinct = np.ones(len(shingles), bool)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        shingles[a:b].sort()
    distinct[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[distinct], np.searchsorted(row[distinct], np.arange(len(column) + 1))


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                sets, bounds = shingle_sets(rows.column("text"), words)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                names = np.zeros((rows.num_rows, 2), np.uint64)
                values = np.zeros((rows.num_rows, VALUES), np.uint16)
                if len(filled):
                    begins = bounds[:-1][filled]
                    for k in range(2):
                        names[filled, k] = np.add.reduceat(mix(sets ^ _SALT[40 + k]), begins)
                    for k in range(VALUES):
                        least = np.minimum.reduceat((sets ^ _SALT[k]) * _ODD[k], begins)
                        values[filled, k] = (mix(least) >> np.uint64(64 - BITS)).astype(np.uint16)
                full = sizes > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(k) for k in ("doc_id", "row_id", "row_hash")),
                        pa.array(sizes.astype(np.int64)),
                        pa.array([x.tobytes() if f else None for x, f in zip(names, full, strict=True)], pa.binary()),
                        pa.array([x.tobytes() if f else None for x, f in zip(values, full, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "row_id", "row_hash", "n_shingles", "node", "signature"],
                )

    return sign


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class under every chunk of its signature with one value left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        values = values.reshape(-1, VALUES // CHUNK, CHUNK).astype(np.uint64)
        for chunk in range(VALUES // CHUNK):
            for gap in range(CHUNK):
                key = np.full(len(values), chunk * CHUNK + gap + 1, np.uint64)
                for k in range(CHUNK):
                    if k != gap:
                        key = mix(key ^ values[:, chunk, k] ^ _SALT[k])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("node")], ["key", "node"])


def _spread(words: int):
    """The shingles of each class, a row for each, with the size of the set."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                sets, bounds = shingle_sets(rows.column("text"), words)
                sizes = np.diff(bounds).astype(np.int64)
                row = np.repeat(np.arange(rows.num_rows), sizes)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node").take(pa.array(row)), pa.array(sizes[row]), pa.array(sets.view(np.int64))],
                    ["node", "size", "shingle"],
                )

    return spread


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """Each set of ``node, size, shingle`` under its rarest shingles that other sets have too.

    Two sets that overlap by ``percent`` of their union have a common shingle
    among the first ``100 - percent`` in a hundred of both, in any order that
    holds for all sets; here it is the number of sets with the shingle.
    ``rest`` counts the shared shingles from this one on: no more can be common
    to two sets whose first common shingle it is.
    """
    shared = sets.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (
        sets.join(shared, "shingle")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    )
    needed = F.ceil(F.col("size") * percent / 100)
    alone = F.col("size") - F.size("shared")
    first = F.greatest(F.col("size") - needed + 1 - alone, F.lit(0)).cast("int")
    return ordered.select(
        "node", "size", F.size("shared").alias("n_shared"), F.posexplode(F.slice("shared", F.lit(1), first)).alias("at", "one")
    ).select("node", "size", F.col("one.shingle").alias("shingle"), (F.col("n_shared") - F.col("at")).alias("rest"))


def _confirm(words: int, percent: int):
    """Keep the pairs whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text_a"):
                sets, bounds = zip(*(shingle_sets(rows.column(k), words) for k in ("text_a", "text_b")), strict=True)
                keep = []
                for i in range(rows.num_rows):
                    a, b = (s[o[i] : o[i + 1]] for s, o in zip(sets, bounds, strict=True))
                    both = np.concatenate([a, b])
                    both.sort()
                    common = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(100 * common >= percent * (len(both) - common))
                yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b")], ["a", "b"]).filter(pa.array(keep))

    return confirm


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures are under the distance that the keys guarantee to find."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16) for k in ("signature_a", "signature_b"))
        apart = (a != b).reshape(-1, VALUES).sum(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
            pa.array(apart < 2 * VALUES // CHUNK + CHUNK)
        )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union, directly or in a chain.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    non-blank bytes, the case of A-Z aside. Returns a row per input row:
    ``doc_id``, ``row_id``, ``row_hash``, ``n_shingles`` and ``component_id``,
    the least id of the group. A document without words is alone; a null id is
    passed over when the least is taken, and a group without ids has null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *row_keys())
    signed = stored(
        texts.mapInArrow(
            _sign(words),
            "doc_id long, row_id long, row_hash long, n_shingles long, node binary, signature binary",
        ),
        "signatures",
    )
    classes = stored(
        signed.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min(F.struct("row_id", "row_hash")).alias("row"),
            F.first("signature").alias("signature"),
        ),
        "classes",
    )
    filed = classes.select("node", "signature").mapInArrow(_file, "key long, node binary")
    crowds = stored(filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "crowds")
    members = stored(filed.join(crowds, "key"), "members")
    meetings = members.groupBy("node").agg(F.sum("n").alias("meetings"))
    heads = members.join(meetings, "node").groupBy("key").agg(F.max_by("node", F.struct("meetings", "node")).alias("head"))

    met = members.join(stored(heads, "heads"), "key").where("node != head")
    met = stored(met.select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct(), "met")
    involved = members.select("node").distinct().join(classes.select("node", "row.*"), "node")
    bodies = stored(
        texts.select("row_id", "row_hash", "text")
        .dropDuplicates(["row_id", "row_hash"])
        .join(involved, ["row_id", "row_hash"])
        .select("node", "text"),
        "bodies",
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            body = bodies.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))
            pairs = pairs.join(body, end)
        return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(words, percent), "a binary, b binary")

    links = stored(confirmed(met), "links")
    first = connected(links)

    # Keys of two members are done. Members of larger ones in different components may still be linked.
    placed = members.where("n > 2").join(first, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    placed = stored(placed, "placed")
    mixed = placed.groupBy("key").agg((F.min("root") != F.max("root")).alias("mixed")).where("mixed").select("key")
    open_nodes = stored(placed.join(mixed, "key").select("node", "root").distinct(), "open")
    sets = bodies.join(open_nodes.select("node"), "node").mapInArrow(_spread(words), "node binary, size long, shingle long")
    again = stored(_rarest(stored(sets, "sets"), percent).join(open_nodes, "node"), "again")

    # Those outside a shingle's largest component meet all others that are of a size to be similar.
    largest = (
        again.groupBy("shingle", "root")
        .agg(F.count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.min("size").alias("least_size"), F.count("*").alias("roots"))
        .where("roots > 1")
    )
    outside = again.join(stored(largest, "largest"), "shingle").where(
        (F.col("root") != F.col("main")) & ((100 + percent) * F.col("rest") >= percent * (F.col("size") + F.col("least_size")))
    )

    def end_of_pair(rows: DataFrame, end: str) -> DataFrame:
        return rows.select("shingle", *(F.col(k).alias(f"{k}_{end}") for k in ("node", "root", "size", "rest")))

    similar_size = (100 + percent) * F.least("rest_x", "rest_y") >= percent * (F.col("size_x") + F.col("size_y"))
    across = (
        end_of_pair(outside, "x")
        .join(end_of_pair(again, "y"), "shingle")
        .where((F.col("root_x") != F.col("root_y")) & similar_size)
        .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b"))
        .distinct()
        .join(met, ["a", "b"], "left_anti")
    )
    for end in ("a", "b"):
        sign = classes.select(F.col("node").alias(end), F.col("signature").alias(f"signature_{end}"))
        across = across.join(sign, end)
    across = stored(across.mapInArrow(_near, "a binary, b binary"), "across")
    more = stored(confirmed(across), "more_links")
    roots = first if more.isEmpty() else connected(links.union(more))

    grouped = roots.join(classes.select("node", "least_id"), "node")
    least = stored(grouped.groupBy("root").agg(F.min("least_id").alias("component_id")), "least")
    groups = classes.join(roots, "node", "left").join(least, "root", "left")
    groups = stored(groups.select("node", F.coalesce("component_id", "least_id").alias("component_id")), "groups")
    return signed.join(groups, "node", "left").select(
        "doc_id",
        "row_id",
        "row_hash",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
