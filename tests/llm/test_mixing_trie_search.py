"""Mixing, the conversation trie and ranked search on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crimelens.llm.lexical_search import search
from crimelens.llm.mixing import mix_sources
from crimelens.llm.prefix_trie import prefix_trie

DRAW = random.Random(11)
DOCS = "doc_id long, text string, source string"


def by_weight(number):
    return F.when(number % 2 == 0, 5).otherwise(1)


def made_up_documents():
    """Sources of very different sizes, one of them null, with empty, repeated and very long rows."""
    rows = [(k, " ".join(["word"] * DRAW.randrange(1, 40)), "large") for k in range(300)]
    rows += [(k, "a b c", "small") for k in range(300, 304)] + [(400, "w " * 5000, "m"), (401, "x\x0by\tz", "m")]
    rows += [(500, "", "none"), (501, None, "none"), (600, "one two", None), (700, "same row", "twice"), (700, "same row", "twice")]
    return [*rows, (None, "no id", "large")]


def test_sources_meet_their_targets_to_the_word(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, DOCS).withColumns({"size": F.lit("x"), "place": F.lit(1), "weight": F.lit(0)})
    got = mix_sources(docs, by_weight).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").split())) for i, t, _ in rows)

    size = Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    weights = {s: (5, 1)[k % 2] for k, s in enumerate([*sorted(s for s in size if s is not None), None])}
    target, free = {}, set(size)
    while free:
        share = (sum(size.values()) - sum(target.values())) / sum(weights[s] for s in free)
        full = {s for s in free if 3 * size[s] < share * weights[s]}
        target |= {s: 3 * size[s] for s in full} if full else {s: share * weights[s] for s in free}
        free = free - full if full else set()
    sources = defaultdict(set)
    for doc_id, _, source in rows:
        sources[doc_id].add(source)
    taken = Counter()
    for r in got:
        source = "large" if r.doc_id is None else next(iter(sources[r.doc_id]))
        assert r.source_size == size[source] and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in size)


def test_larger_budgets_contain_smaller_ones_and_reruns_agree(spark):
    docs = spark.createDataFrame(made_up_documents(), DOCS).where("doc_id < 304")

    def taken(weight):
        mixed = mix_sources(docs.repartition(7), lambda n: F.when(n == 0, 1).otherwise(weight)).collect()
        return {r.doc_id: r.taken for r in mixed}

    few, more = taken(10_000), taken(1)
    assert few == taken(10_000)
    assert all(few[k] <= more[k] for k in range(300)) and sum(few.values()) < sum(more.values()) + 100


def test_an_empty_table_gives_no_mix_no_trie_and_no_ranks(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mix_sources(docs, by_weight).count() == 0
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    items = spark.createDataFrame([(1, "word"), (2, None), (3, "?!")], "item_id long, text string")
    assert search(docs, items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


TURNS = "conv_id long, turns array<struct<role:string,text:string>>"


@pytest.mark.parametrize("rows_in_batch", [3, 10_000])
def test_trie_equals_all_prefixes(spark, rows_in_batch):
    # Made-up chat turns: few different ones, so that conversations share starts and many are equal.
    turns = [("user", "hi"), ("user", "hello é"), ("bot", "hi"), ("us", "erhi"), (None, None), ("user", "")]
    rows = [(k, [DRAW.choice(turns) for _ in range(DRAW.randrange(5))]) for k in range(150)]
    rows += [(k, [("user", "hi"), ("bot", "yes")]) for k in range(1000, 1060)] + [(7, None), (2000, [("user", "long")] * 400)]
    conversations = spark.createDataFrame([*rows, (None, [("user", "nobody")])], TURNS).withColumn("path", F.lit(1))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_in_batch)
    try:
        got = [tuple(r) for r in prefix_trie(conversations).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)

    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, own in sorted(rows, key=lambda r: r[0]):
        own = tuple((r or "", t or "") for r, t in own or [])
        ends[own].append(str(conv_id))
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv_id)
            if depth:
                children[own[: depth - 1]].add(own[:depth])
    leaves, saved, want = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(ends[node]).encode()).hexdigest()
        want.append((members[node][0], len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    assert Counter(got) == Counter(want)


def test_ranks_equal_scores_of_all_documents(spark):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    fold = str.maketrans({c: c + 32 for c in range(65, 91)})
    words = ["The", "the", "cat", "É", "é", "x1", "sat", "on", "mat", "dog"]
    texts = [" ".join(DRAW.choices(words, range(len(words), 0, -1), k=DRAW.randrange(1, 60))) for _ in range(400)]
    rows = list(enumerate(texts)) + [(k, "cat, cat!") for k in range(400, 480)] + [(900, None), (901, ""), (902, "?"), (903, "dog " * 30_000)]
    items = [(1, "The cat sat on the mat"), (2, "CAT"), (3, "É x1 dog"), (4, "unheard"), (5, None), (6, "..."), (1, "The cat sat on the mat")]

    terms = {i: Counter(term.findall((t or "").translate(fold))) for i, t in rows}
    lengths = {i: sum(c.values()) for i, c in terms.items()}
    n_docs, total = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    holders = Counter(t for c in terms.values() for t in c)
    want = []
    for item_id, text in dict(items).items():
        scores = Counter()
        for t in set(term.findall((text or "").translate(fold))):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            for i, c in terms.items():
                if c[t]:
                    scores[i] += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * lengths[i] * n_docs // total)))
        top = sorted((-s, i) for i, s in scores.items() if s > 0)[:50]
        want += [(item_id, k + 1, i, -s) for k, (s, i) in enumerate(top)]

    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"terms": F.lit(1), "score": F.lit("x")}).repartition(3)
    got = search(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
