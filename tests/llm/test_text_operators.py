"""Text operators on small made-up tables, against brute force or planted cases."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crimelens.llm import (
    decontamination,
    fingerprints,
    language_model,
    licenses,
    line_chunks,
    log_bilinear,
    near_duplicates,
    packing,
    page_text,
    repeated_text,
    tables,
    toxicity,
)

DRAW = random.Random(5)
VOCABULARY = ["".join(DRAW.choice("abcdefghijklmnop") for _ in range(DRAW.randint(2, 8))) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(DRAW.choice(VOCABULARY) for _ in range(words))


SHARED = prose(60)
LONG = prose(120)
ROWS = [
    (1, LONG),
    (2, LONG),
    (3, LONG + " changed"),
    (4, prose(30) + " " + SHARED + " " + prose(20)),
    (5, SHARED + " " + prose(40)),
    (6, ""),
    (7, None),
    (None, prose(50)),
    (8, "two words"),
    (8, "two words"),
    (9, "é" * 300),
    (10, prose(4000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, repeats, empty and long texts, and extra columns named like inner ones."""
    frame = spark.createDataFrame(ROWS, "doc_id long, text string")
    return frame.withColumns({"row_id": F.lit("x"), "node": F.lit(1), "n": F.lit(2), "chunks": F.lit(3)})


def test_repeated_strings_are_removed(docs):
    texts = [(i, (t or "").encode()) for i, t in ROWS]
    seen = Counter(t[p : p + 200] for _, t in texts for p in range(len(t) - 199))
    want = Counter()
    for i, t in texts:
        gone = {p + k for p in range(len(t) - 199) if seen[t[p : p + 200]] > 1 for k in range(200)}
        want[i, len(t), bytes(b for p, b in enumerate(t) if p not in gone)] += 1
    got = repeated_text.remove_repeats(docs, 200).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == want


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for _, t in ROWS]
    group = list(range(len(ROWS)))
    for a, b in combinations(range(len(ROWS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((ROWS[k][0] for k in range(len(ROWS)) if group[k] == g and ROWS[k][0] is not None), default=None) for g in group}
    got = near_duplicates.near_duplicates(docs, words=4).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter(
        (ROWS[k][0], len(sets[k]), least[group[k]]) for k in range(len(ROWS))
    )


def test_pieces_rebuild_every_document(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.where("doc_id != 8"), path, capacity=256).collect()
    for doc_id, text in ROWS:
        if doc_id not in (None, 8):
            own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
            ids = b"".join(bytes(p.ids) for p in own)
            want = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
            assert [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] == want
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= 256


@pytest.mark.parametrize("length", [2, 3, 12])
def test_repeated_passages_go_whole_but_their_first_copy_stays(spark, length):
    passage = "\n".join(prose(9) for _ in range(length))
    around = {i: [prose(8) for _ in range(4)] for i in range(1, 5)}
    rows = [(i, "\n".join([*a[:2], passage, *a[2:]])) for i, a in around.items()] + [(5, None), (6, "one line"), (7, "one line")]
    rows += [(8, passage), (9, "same\nsame\nsame"), (10, f"new\n\n{passage}\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs).collect()}
    want = dict(rows) | {i: "\n".join(around[i]) for i in (2, 3, 4)} | {8: "", 10: "new\n\n"}
    # Of three equal lines, two are a passage that stands first.
    assert left == want | {9: "same\nsame"}


def test_lines_that_go_equal_those_of_all_pairs(spark):
    rows = [(k, "\n".join(DRAW.choice("uvwxyz") + DRAW.choice(["", " ", "\n"]) for _ in range(DRAW.randrange(9)))) for k in range(60)]
    rows = [(-3, "w\nx"), (-2, "w\nx\ny"), (-1, "x\ny\nz"), *rows, (99, None)]
    pairs, own = {}, {}
    for i, text in rows:
        lines = (text or "").split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip()]
        own[i] = lines, list(zip(filled, filled[1:]))
        for a, b in own[i][1]:
            pairs.setdefault((lines[a], lines[b]), []).append((i, a, b))
    first = {places[0] for places in pairs.values()}
    want = {}
    for i, (lines, places) in own.items():
        later = {k for a, b in places if (i, a, b) not in first for k in range(a, b + 1)}
        stays = {k for a, b in places if (i, a, b) in first and len(pairs[lines[a], lines[b]]) > 1 for k in range(a, b + 1)}
        want[i] = "\n".join(line for k, line in enumerate(lines) if k not in later - stays)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lines": F.lit(1), "gone": F.lit("x")})
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert got == want | {99: None}
    assert (got[-3], got[-2]) == ("w\nx", "x\ny")


def test_copied_lines_are_cut_into_the_same_chunks_anywhere(spark):
    passage = [prose(6) for _ in range(200)]
    rows = [(1, "\n".join(passage)), (2, "\n".join([prose(6), "", *passage[20:], prose(6)]))]
    docs = spark.createDataFrame(rows, "row_id long, text string").withColumn("row_hash", F.lit(0))
    chunks = {i: {(r.one, r.two) for r in line_chunks._chunks(docs).where(F.col("row_id") == i).collect()} for i in (1, 2)}
    assert len(chunks[2]) > 5 and len(chunks[2] - chunks[1]) == 2


def test_lines_with_equal_hashes_stay_if_their_bytes_differ(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_line_hash", lambda line: F.length(line).cast("long"))
    rows = [(1, "aa\nbb\ncc"), (2, "dd\nee\nff"), (3, "aa\nbb\ncc")]
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == dict(rows) | {3: ""}


def test_benchmark_items_are_found_with_edits(spark):
    items = [(k, prose(30)) for k in range(20)]
    rows = [(k, f"{prose(50)} {t.upper()}! {prose(9)}") for k, t in items] + [(100, prose(500)), (101, None), (102, "")]
    rows += [(200 + k, f"{prose(13)} {t.replace(t.split()[14], 'other', 1)} {prose(9)}") for k, t in items]
    found = decontamination.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([*items, (None, None)], "item_id long, text string"),
    ).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert {(k, k) for k in range(20)} <= pairs
    assert len({(200 + k, k) for k in range(20)} & pairs) >= 18
    assert all(d % 100 == i for d, i in pairs)


@pytest.mark.parametrize("share", [0.03, 0.05, 0.1, 0.14])
def test_items_with_scattered_character_edits_are_found(share):
    """Against the exact edit distance of all pairs of made-up items and texts."""
    items = [(k, prose(DRAW.randrange(15, 60))) for k in range(60)]

    def edited(text):
        signs = list(text)
        for k in sorted(DRAW.sample(range(len(signs)), int(share * len(signs))), reverse=True):
            signs[k : k + 1] = DRAW.choice([[], [signs[k], "q"], ["q"]])
        return "".join(signs)

    texts = [f"{prose(40)} {edited(t)} {prose(30)}" for _, t in items] + [prose(90) for _ in range(20)]
    plain = [" ".join(decontamination.words_of(t)) for t in texts]
    want = {
        (r, k) for r, text in enumerate(plain) for k, item in items
        if decontamination.edit_distance_within(item, text)[0] <= 0.15 * len(item)
    }
    got = {(r, k) for r, k, _ in decontamination.Matcher(items, 0.15).matches(pa.array(texts))}
    assert len(want) >= 55 and got <= want and len(got) >= 0.9 * len(want)


def test_short_items_are_found_exactly():
    items = [(1, "Ab"), (2, "the end"), (3, "x"), (4, ""), (5, "one two three four five")]
    texts = pa.array(["say ab now", "This is THE end.", "a, x", None, "", "one two three four five six", "é" * 50, "the bend"])
    found = {(r, k) for r, k, _ in decontamination.Matcher(items, 0.0).matches(texts)}
    assert found == {(0, 1), (1, 2), (2, 3), (5, 5)}


def test_benchmark_items_without_their_first_words_are_found_at_the_start_of_a_text(spark):
    items = [(k, prose(30)) for k in range(20)]
    rows = [(k, " ".join(t.split()[2:])) for k, t in items]
    found = decontamination.find_items(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(20)}


def test_model_beats_word_counts_on_held_out_text(spark, docs):
    rows = spark.range(400).select("id", F.lit("the cat sat on the mat").alias("text")).collect()
    texts = spark.createDataFrame([(r.id, f"{r.text} {prose(5)}") for r in rows], "doc_id long, text string")
    held = language_model.score_documents(texts, F.col("doc_id") % 5 == 1).where("held_out").collect()
    assert len(held) == 80 and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_documents(docs, F.lit(True)).where("train_tokens = 0").count() == len(ROWS)


def test_token_counts_and_base_scores_match_a_plain_count(spark, docs):
    rows = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect() if r.doc_id is not None}
    rows |= {9000: "Caf\u00e9 CAF\u00c9 caf\u00e9\u00a0x", 9005: " \t\r\n", 9006: "unheard"}

    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    counts = Counter(w for k, text in rows.items() if k % 5 != 1 for w in words(text))
    total, distinct = sum(counts.values()), len(counts)
    table = spark.createDataFrame([*rows.items()], "doc_id long, text string").withColumn("held_out", F.lit("clash"))
    scored = language_model.score_documents(table, F.col("doc_id") % 5 == 1).collect()
    assert len(scored) == len(rows)
    for r in scored:
        own = words(rows[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_next_word_probabilities_add_up_and_follow_the_context():
    # Word 3k is followed by 3k+1, then 3k+2, then any other start.
    draw = np.random.default_rng(1)
    text = (3 * draw.integers(0, 10, 20000)[:, None] + np.arange(3)).ravel()
    before = np.stack([np.roll(text, k) for k in range(1, log_bilinear.CONTEXT + 1)], 1)
    model = log_bilinear.LogBilinear(np.bincount(text, minlength=31).astype(float))
    model.learn(iter([(before, text)]), 0.3, [1])
    every = [model.log10(np.full(50, w), lambda at: before[at]) for w in range(31)]
    assert np.allclose(np.sum(np.power(10.0, every), axis=0), 1, atol=1e-4)
    # Two of three words are certain and the third is one of ten: 1/3 on average, against 1.48 without context.
    assert -0.6 < model.log10(text, lambda at: before[at]).mean() < -0.3


def test_fingerprints_tell_edits_from_other_texts(docs):
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect() if r.doc_id != 8}
    assert got[1].fingerprint == got[2].fingerprint and got[6].fingerprint == ""
    assert got[10].near_edited > 0.5 > got[10].near_next
    text, following = ROWS[11][1], ROWS[10][1]
    third = len(text) // 3
    assert got[10].edited == text[: len(text) - third] + following[:third]


def test_fingerprints_hold_every_anchor():
    words = prose(4000).split()
    changed = [" ".join([*words[:k], "changed", "words", *words[k + 2 :]]) for k in range(50, 4000, 200)]
    whole, *others = fingerprints.anchors([" ".join(words), *changed])
    assert all(0.99 < fingerprints.likeness(whole, x) < 1 for x in others)
    passage = prose(12)
    one, two = fingerprints.anchors([f"{prose(2000)} {passage} {prose(10)}", f"{passage} {' '.join(reversed(words))}"])
    assert fingerprints.likeness(one, two) > 0


def test_likeness_is_that_of_the_longest_common_subsequence():
    for _ in range(50):
        a, b = (np.array([DRAW.randrange(6) for _ in range(DRAW.randrange(1, 90))], np.uint32) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            above = row
            row = [0]
            for i, y in enumerate(b):
                row.append(above[i] + 1 if x == y else max(row[i], above[i + 1]))
        assert fingerprints.likeness(a, b) == 2 * row[-1] / (len(a) + len(b))


def test_licences_are_told_apart(spark):
    rows = [(1, f"{prose(70)} Licensed under CC BY-NC 4.0. {prose(5)}"), (2, "released under the MIT licence"), (3, None)]
    rows += [(4, f"{prose(33)}\nThis work is licensed under the GNU General Public License, version 3.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "CC-BY-NC-4.0"), (4, "GPL-3.0")}


def test_every_notice_is_found_amid_other_text(spark):
    rows = [(1000 * k + i, f"{prose(20 + i % 9)} {text}. {prose(20)}") for k, (_, text) in enumerate(licenses.NOTICES) for i in range(100)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    hits = Counter(r.doc_id // 1000 for r in found if r.license == licenses.NOTICES[r.doc_id // 1000][0])
    assert min(hits[k] for k in range(len(licenses.NOTICES))) >= 97


def test_standard_headers_tags_and_titles_name_one_licence(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    cases = [(header.format(kind, version), name) for kind, version, name in [
        ("", "3", "GPL-3.0"), ("", "2", "GPL-2.0"), ("Lesser ", "3", "LGPL-3.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Affero ", "3", "AGPL-3.0")
    ]]
    cases += [
        ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
        ("Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/", "Apache-2.0"),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", "LGPL-3.0"),
        ("Mozilla Public License Version 2.0\n====", "MPL-2.0"),
    ]
    cases += [(text, name) for name, text in licenses.NOTICES]
    rows = [(k, text) for k, (text, _) in enumerate(cases)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(k, name) for k, (_, name) in enumerate(cases)}


def test_article_is_read_without_what_surrounds_it(spark):
    body = "<p>First &amp; <b>bold</b>\n text that is long enough</p><p>Second one, also rather long"
    page = (
        f"<html><head><title>T</title></head><body><div class='menu'><a href=x>Home</a></div><div id=main class='post p12'>{body}"
        "<div class=comments><p>Reader says hi</p></div></div><footer>&copy; x</footer></body></html>"
    )
    rows = [(k, f"http://a.example/{k}", page) for k in range(3)] + [(4, None, None), (5, "http://a.example/5", "")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = "First & bold text that is long enough\nSecond one, also rather long"
    assert got == {0: want, 1: want, 2: want, 4: "", 5: ""}


def test_headline_lead_and_closing_section_stay_with_the_article():
    long = " ".join(["A paragraph of the article."] * 40)
    flat = f"<body><div class=nav><a href=x>Home</a></div><article><div class=content><p>{long}</p><p>More.</p></div></article></body>"
    page = flat.replace("<article>", "<article><h1>Headline</h1><div class=lead><p>Lead</p></div>")
    page = page.replace("</article>", "<section><p>In closing</p></section></article>")
    want = f"Headline\nLead\n{long}\nMore.\nIn closing"
    assert page_text.main_text(page, None) == want
    # The path that other pages of the host agree on may miss a part of this one.
    path = page_text.best_container(page_text.text_blocks(flat))
    assert path[-1] == "div.content" and page_text.main_text(page, path) == want


def test_disguised_insults_are_scored_like_plain_ones(spark):
    # Made-up labels: texts with the word "idiot" are toxic.
    rows = [(k, prose(40) + (" idiot " if k % 4 == 0 else " ") + prose(10)) for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows] + [(None, 1), (900, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 300)
    plain = prose(40)
    tests = [(0, plain), (1, f"{plain} 1d10t"), (2, f"{plain} i d i o t"), (3, f"{plain} idiooot"), (4, None), (5, "")]
    frame = spark.createDataFrame(tests, "k int, text string")
    score = {r.k: r.s for r in frame.select("k", toxicity.toxicity(model, F.col("text")).alias("s")).collect()}
    assert max(score[0], score[4], score[5]) < 0.3 < min(score[1], score[2], score[3])


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_text.remove_repeats(docs).isEmpty() and near_duplicates.near_duplicates(docs).isEmpty()
    assert fingerprints.fingerprint_documents(docs).isEmpty() and line_chunks.remove_repeated_chunks(docs).isEmpty()
    assert language_model.score_documents(docs, F.lit(False)).isEmpty()


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    before = shuffled()
    rows = tables.stored(spark.range(1000).repartition(4, "id"), "numbers")
    deadline = time.monotonic() + 20
    while not shuffled() <= before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert shuffled() <= before
    assert rows.count() == 1000
