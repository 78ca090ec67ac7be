"""Mixing the sources of a corpus to target weights.

A source's target is cut out of its documents with a threshold on a hash of
each document: those below it are taken, so a larger budget always contains a
smaller one, and no document needs to be sorted or sent anywhere. The
threshold is found from a histogram that sums the words of each source by the
leading bits of the hash. Only the bucket in which the budget runs out is
looked at again, by its next bits, until one hash value is left.

A source whose target is above its size is repeated: whole copies first, and
the threshold decides which documents come once more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimelens.llm.tables import row_keys, stored
from crimelens.operators.ranking import with_positions

# A document's place is a 60-bit hash, looked at 15 bits at a time.
LEVELS = 4
BITS = 15

WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add ``target`` to ``source_size, weight``: shares by weight of the sum of all sizes.

    No target passes ``max_copies`` times its source's size. What a source
    cannot take is shared by weight among the others, again until no target
    is above its limit. Each round brings two sums to the driver.
    """
    most = max_copies * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = most <= share * F.col("weight")
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, most)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        raised = (total - taken) / weight if weight else share
        if raised <= share:
            return sources.withColumn("target", F.least(most.cast("double"), F.lit(share) * F.col("weight")))
        share = raised


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source_no, edge, before, at_edge``: the hash value at which each budget runs out.

    ``before`` is the number of words below the value ``edge`` and ``at_edge``
    the number at it. Sources whose budget covers everything, or nothing, have
    no row.
    """
    rows = sizes.select("source_no", "place", "size")
    edges = budgets.select("source_no", "budget", F.lit(0).cast("long").alias("edge"), F.lit(0).cast("long").alias("before"))
    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        bucket = F.shiftright("place", shift)
        sums = rows.groupBy("source_no", bucket.alias("bucket")).agg(F.sum("size").alias("at_edge"))
        upto = F.sum("at_edge").over(Window.partitionBy("source_no").orderBy("bucket"))
        reached = sums.withColumn("upto", upto).join(edges, "source_no")
        passed = F.col("before") + F.col("upto")
        edges = stored(
            reached.where((passed > F.col("budget")) & (passed - F.col("at_edge") <= F.col("budget"))).select(
                "source_no", "budget", F.col("bucket").alias("edge"), (passed - F.col("at_edge")).alias("before"), "at_edge"
            ),
            "thresholds",
        )
        inside = edges.select("source_no", F.col("edge").alias("_edge"))
        rows = rows.join(inside, "source_no").where(bucket == F.col("_edge")).drop("_edge")
        if level < LEVELS - 1:
            edges = edges.drop("at_edge")
    return edges


def mix_sources(docs: DataFrame, weight_of: Callable[[Column], Column], max_copies: int = 3) -> DataFrame:
    """How much of each document a mix of the given weights takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored. ``weight_of`` gives a source's weight from its number in the
    order of their names, counted from 0, null last. Returns ``doc_id, size,
    source_size, target, taken``: words of the document, words and target of
    its source, and words taken, repeats counted. The mix is as large as the
    corpus. The document at the threshold gives as many words as are still
    missing, so that a source meets its target to the word; rows that are
    equal in id and text share what is missing among them. Null and empty
    texts have size 0 and give nothing, and a null source is a source. The
    same rows always give the same mix.
    """
    row_id, row_hash = row_keys()
    place = F.shiftrightunsigned(F.xxhash64(row_id, row_hash), 64 - LEVELS * BITS)
    sizes = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), place.alias("place")
    )
    sizes = stored(sizes, "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_positions(sources, [F.col("source").asc_nulls_last()], "source_no")
    sources = stored(target_sizes(sources.withColumn("weight", weight_of(F.col("source_no") - 1)), max_copies), "sources")

    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = sources.withColumn("copies", copies).withColumn(
        "budget", F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long")
    )
    numbers = budgets.select(F.col("source").alias("_source"), "source_no", "source_size", "target", "copies", "budget")
    rows = sizes.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    edges = _thresholds(rows, budgets)
    found = rows.join(edges.drop("budget"), "source_no", "left")
    missing = F.floor(F.col("size") * (F.col("budget") - F.col("before")) / F.col("at_edge"))
    more = (
        F.when(F.col("edge").isNull(), F.when(F.col("budget") > 0, F.col("size")).otherwise(0))
        .when(F.col("place") < F.col("edge"), F.col("size"))
        .when(F.col("place") == F.col("edge"), missing)
        .otherwise(0)
    )
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + more).cast("long").alias("taken"))
