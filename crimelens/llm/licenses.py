"""Finding licence notices in documents.

Notices are sets of three-word shingles. A text is covered with windows of
``WINDOW`` shingles, one every ``STEP``, so that some window holds ``WINDOW -
STEP + 1`` neighbouring shingles of any notice in it, or all of a shorter one.
Windows and notices share a MinHash value with a probability of their
similarity, at least 2/8 for two shingles. Each of ``BANDS`` bands is one
value under a hash of its own, so a notice is retrieved with a probability of
1 - (6/8)**BANDS, 99.9 % here, and mostly more. A match is confirmed if the
text around the window holds enough of the notice's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.llm.tables import once

WORDS, WINDOW, STEP, BANDS = 3, 8, 4, 24

# Licences by SPDX identifier, with the sentences, standard headers, tags and titles that announce them.
# Each is short enough that another licence or version lacks more of its shingles than a match may.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "MIT License Copyright (c)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "the GNU General Public License as published by the Free Software Foundation, version 3 of the License"),
    ("GPL-3.0", "the GNU General Public License version 3 as published by the Free Software Foundation"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("GPL-2.0", "the GNU General Public License as published by the Free Software Foundation, version 2 of the License"),
    ("GPL-2.0", "the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "the GNU Lesser General Public License as published by the Free Software Foundation, version 3 of the License"),
    ("LGPL-3.0", "the GNU Lesser General Public License version 3 as published by the Free Software Foundation"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License"),
    ("LGPL-2.1", "the GNU Lesser General Public License as published by the Free Software Foundation, version 2.1 of the License"),
    ("LGPL-2.1", "the GNU Lesser General Public License version 2.1 as published by the Free Software Foundation"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "the GNU Affero General Public License as published by the Free Software Foundation, version 3 of the License"),
    ("AGPL-3.0", "the GNU Affero General Public License version 3 as published by the Free Software Foundation"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "BSD 3-Clause License"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "governed by a BSD-style license"),
    ("BSD", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD", "SPDX-License-Identifier: BSD-2-Clause"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "ISC License Copyright (c)"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Unlicense", "SPDX-License-Identifier: Unlicense"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-4.0", "SPDX-License-Identifier: CC-BY-4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-SA-4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-NC-4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"),
]


def _words(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, without case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _join(words: Column) -> Column:
    """Hashes of the shingles of a text in order, from those of its words."""
    count = F.size(words) - (WORDS - 1)
    places = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]))


def _hashed(shingles: Column) -> Column:
    """The shingles as each band hashes them; a window's MinHash values are the least of each."""

    def in_band(band: int) -> Column:
        return F.transform(shingles, lambda s: F.xxhash64(F.lit(band), s))

    return F.array(*[in_band(b) for b in range(BANDS)])


def _band_values(hashed: Column, at: Column, size: int) -> Column:
    return F.array(*[F.array_min(F.slice(F.get(hashed, F.lit(b)), at, size)) for b in range(BANDS)])


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.9) -> DataFrame:
    """Which licences each document announces: ``doc_id, license, containment``.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``containment``
    is the largest share of a notice's shingles found together, at least the
    given one. A document without notices, or a null text, gives no row;
    repeated ids are taken together. Case and punctuation do not count.
    """
    spark = docs.sparkSession
    known = (
        spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(notices)], "notice int, license string, text string")
        .withColumn("body", _join(_words(F.col("text"))))
        .withColumn("keys", _band_values(_hashed(F.col("body")), F.lit(1), WINDOW - STEP + 1))
    )
    listed = known.select("notice", "license", "body", "keys").collect()
    keys = sorted({k for r in listed for k in r["keys"]})
    bodies = spark.createDataFrame(
        [(k, r.license, r.body) for r in listed for k in r["keys"]], "key long, license string, body array<long>"
    )

    words = docs.select("doc_id", once(_words(F.col("text"))).alias("words"))
    texts = words.select("doc_id", once(_join(F.col("words"))).alias("shingles")).where("size(shingles) > 0")
    # A text without any of the shingles that the notices' keys come from cannot share a key.
    first = sorted({s for r in listed for s in r["body"][: WINDOW - STEP + 1]})
    texts = texts.where(F.exists("shingles", lambda s: s.isin(first)))
    texts = texts.withColumn("hashed", once(_hashed(F.col("shingles"))))
    starts = F.sequence(F.lit(1), F.size("shingles"), F.lit(STEP))
    hits = F.filter(
        F.transform(
            starts,
            lambda at: F.struct(
                at.alias("at"),
                F.filter(_band_values(F.col("hashed"), at, WINDOW), lambda k: k.isin(keys)).alias("keys"),
            ),
        ),
        lambda window: F.size(window["keys"]) > 0,
    )
    found = texts.withColumn("hits", once(hits)).where(F.size("hits") > 0).select("doc_id", "shingles", F.explode("hits").alias("hit"))
    found = found.select("doc_id", "shingles", "hit.at", F.explode(F.array_distinct("hit.keys")).alias("key"))
    size = F.size("body")
    around = F.slice("shingles", F.greatest(F.col("at") - size, F.lit(1)), 2 * size + WINDOW)
    share = F.size(F.array_intersect("body", around)) / F.size(F.array_distinct("body"))
    # The notices are a list in this module or an argument, a few rows in any case.
    return (
        found.join(F.broadcast(bodies), "key")
        .select("doc_id", "license", share.alias("containment"))
        .where(F.col("containment") >= containment)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"))
    )
