"""The prefix trie of conversations: which of them start with the same turns.

Sorted by their turns, conversations with a common start are neighbours. How
many turns two neighbours share is an edge between them, and taking the edges
from the deepest to the shallowest while uniting the conversations they
connect (union-find) builds the trie from its leaves up: two groups that meet
at some depth become children of one branching node there.

Every batch of sorted rows builds a forest of its own. Nodes on the path to
its first or last conversation may go on in the neighbouring batch. They are
contracted to what they hold within the batch and merged with those of all
other batches by the same steps in a second pass. That pass reads at most two
paths for each batch and keeps one path in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.llm.tables import stored

# A turn is told by the SHA-256 of its role and text.
SYMBOL = 32

NODE = {
    "conv_id": pa.int64(),
    "depth": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "ends_sha256": pa.string(),
    # The digest of this node's path, and that of its parent where the parent is finished later.
    "node": pa.binary(),
    "parent": pa.binary(),
}
# A contracted node: its path, what it holds so far, and the ids of the conversations that end there.
CONTRACTED = {
    "path": pa.binary(),
    "sizes": pa.list_(pa.int32()),
    "first_end": pa.int64(),
    "ends": pa.string(),
}
SCHEMA = pa.schema(NODE | CONTRACTED)
SPARK_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary, path binary, sizes array<int>, first_end long, ends string"
)


@dataclass
class Group:
    """United conversations, and the node that their common path of ``depth`` turns leads to."""

    path: bytes
    sizes: list[int]
    depth: int
    convs: int
    least: int | None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list = field(default_factory=list)
    unfinished: bool = False
    rows: list[dict] = field(default_factory=list)

    def unite(self, other: Group) -> None:
        self.convs += other.convs
        self.least = min((x for x in (self.least, other.least) if x is not None), default=None)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends += other.ends
        self.unfinished |= other.unfinished
        self.rows += other.rows


def _digest(ends: list):
    """The SHA-256 state of comma-joined ids, given in pieces of text after at most one earlier state."""
    first, *others = ends or [""]
    state = hashlib.sha256(first.encode()) if isinstance(first, str) else first
    for piece in others:
        state.update(f",{piece}".encode())
    return state


def _shared_turns(a: bytes, b: bytes) -> int:
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // SYMBOL
    turns = 0
    while a[turns * SYMBOL : (turns + 1) * SYMBOL] == b[turns * SYMBOL : (turns + 1) * SYMBOL]:
        turns += 1
    return turns


class Forest:
    """Builds the trie of sorted groups; ``finished`` and ``contracted`` nodes are gathered."""

    def __init__(self, groups: list[Group], open_left: bool, open_right: bool):
        self.finished: list[dict] = []
        self.contracted: list[Group] = []
        if not groups:
            return
        groups[0].unfinished |= open_left
        groups[-1].unfinished |= open_right
        shared = [0] + [_shared_turns(a.path, b.path) for a, b in zip(groups, groups[1:])]
        up = list(range(len(groups)))

        def root(i: int) -> int:
            while up[i] != i:
                up[i] = up[up[i]]
                i = up[i]
            return i

        for edge in sorted(range(1, len(groups)), key=lambda i: -shared[i]):
            left, right = root(edge - 1), root(edge)
            self._rise(groups[left], shared[edge])
            self._rise(groups[right], shared[edge])
            groups[left].unite(groups[right])
            up[right] = left
        self._rise(groups[0], -1)

    def _rise(self, group: Group, depth: int) -> None:
        """Finish the group's nodes below ``depth``: no edge reaches them any more."""
        while group.depth > depth:
            if group.unfinished:
                self._contract(group)
            else:
                self._finish(group)
            group.depth -= 1

    def _finish(self, group: Group) -> None:
        group.leaves = group.leaves if group.children else 1
        if group.depth:
            group.saved += (group.convs - 1) * group.sizes[group.depth - 1]
        for row in group.rows:
            row["parent_conv_id"] = group.least
        row = {
            "conv_id": group.least,
            "depth": group.depth,
            "n_convs": group.convs,
            "n_children": group.children,
            "n_leaves": group.leaves,
            "saved_tokens": group.saved,
            "ends_sha256": _digest(group.ends).hexdigest(),
            "node": hashlib.sha256(group.path[: group.depth * SYMBOL]).digest(),
        }
        self.finished.append(row)
        group.children, group.ends, group.rows = 1, [], [row]

    def _contract(self, group: Group) -> None:
        if group.convs:
            path = group.path[: group.depth * SYMBOL]
            for row in group.rows:
                row["parent"] = hashlib.sha256(path).digest()
            self.contracted.append(
                Group(path, group.sizes[: group.depth], group.depth, group.convs, group.least, group.children, group.leaves, group.saved, group.ends)
            )
        group.convs, group.least, group.children, group.leaves, group.saved, group.ends, group.rows = 0, None, 0, 0, 0, [], []


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=SCHEMA)


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The finished and the contracted nodes of every batch of sorted conversations."""
    for batch in batches:
        ids, paths, sizes = (batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))
        forest = Forest([Group(p, s, len(s), 1, i, ends=[str(i)]) for i, p, s in zip(ids, paths, sizes)], True, True)
        yield _batch(forest.finished)
        yield _batch(
            [
                {
                    "path": g.path, "sizes": g.sizes, "conv_id": g.least, "n_convs": g.convs, "n_children": g.children,
                    "n_leaves": g.leaves, "saved_tokens": g.saved, "ends": ",".join(g.ends) if g.ends else None,
                    "first_end": int(g.ends[0]) if g.ends else None,
                }
                for g in forest.contracted
            ]
        )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the contracted nodes, given in the order of their paths."""
    last_path: list[Group] = []
    for batch in batches:
        groups = [
            Group(
                r["path"], r["sizes"], len(r["sizes"]), r["n_convs"], r["conv_id"], r["n_children"], r["n_leaves"],
                r["saved_tokens"], [r["ends"]] if r["ends"] else [],
            )
            for r in batch.to_pylist()
        ]
        forest = Forest(last_path + groups, False, True)
        yield _batch(forest.finished)
        last_path = sorted(forest.contracted, key=lambda g: g.depth)
        for group in last_path:
            group.ends = [_digest(group.ends)] if group.ends else []
    yield _batch(Forest(last_path, False, False).finished)


def _filled(turn: Column, name: str) -> Column:
    return F.coalesce(turn[name], F.lit(""))


def _symbol(turn: Column) -> Column:
    """Tells turns apart by role and text; the role's length keeps the two from running together."""
    role = _filled(turn, "role")
    return F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, _filled(turn, "text")), 256)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct start of the conversations, the start without turns included.

    ``conversations`` has ``conv_id``, an integer, and ``turns``, an array of
    structs with ``role`` and ``text``; other columns are ignored. A null role
    or text counts as empty, a null array as one without turns. Rows with a
    null id are left out, as nothing could name them; a repeated id counts as
    often as it stands there. Without conversations there is no row.

    A node is told by ``conv_id``, the least of the conversations that start
    with it, and ``depth``, its number of turns. ``parent_conv_id`` names the
    node with one turn less (null for the start without turns). ``n_convs``
    counts its conversations, ``n_children`` the different next turns,
    ``n_leaves`` the nodes without children from it on down. ``saved_tokens``
    adds up, over the same nodes, the characters of the last turn that need
    not be processed again for all conversations but one. ``ends_sha256`` is
    the SHA-256 of the ids of the conversations that end there, in ascending
    order and joined by commas.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, _symbol), "")).alias("path"),
        F.transform(turns, lambda t: F.length(_filled(t, "text"))).alias("sizes"),
    )
    forests = stored(paths.orderBy("path", "conv_id").mapInArrow(_forests, SPARK_SCHEMA), "forests")
    contracted = forests.where("path is not null").repartition(1).sortWithinPartitions("path", "first_end")
    merged = stored(contracted.mapInArrow(_merge, SPARK_SCHEMA), "merged")

    columns = [c for c in NODE if c not in ("node", "parent")]
    nodes = forests.where("path is null").union(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent"))
    waiting = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("_parent"))
    return nodes.where("parent is null").select(*columns).union(waiting.select(*columns))
