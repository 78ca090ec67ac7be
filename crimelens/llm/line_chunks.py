"""Removing passages of several lines that were copied between documents.

Documents are cut into chunks where a rolling hash over the hashes of their
lines says so, hence copied text is mostly cut alike wherever it stands.
Neighbouring chunks share the line at the cut; blank lines do not count. Of
equal chunks the first stays. A passage seldom begins and ends at cuts, so it
is then followed line by line: every two neighbouring lines of the chunks that
stay are compared with those of the others. Hashes only propose what may be
equal; nothing goes before its bytes were compared.

The first of each group of equal line pairs stays whole; every other line that
a later one covers goes. So a copied passage goes whole, whatever surrounds
it, and any two neighbouring lines of the corpus still stand together
somewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.llm.tables import once, row_keys, stored

# Lines that decide on a cut, and the bits that must be 0 there: one line in eight is a cut.
WINDOW = 4
CUT_BITS = 3

OWN = ["row_id", "row_hash"]


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def _is_cut(i: Column) -> Column:
    """Whether the rolling hash of the lines up to the ``i``-th that is not blank asks for a cut there."""
    # Each line shifts the earlier ones left, until they leave the 64 bits.
    rolling = F.get("hashes", i)
    for back in range(1, WINDOW):
        rolling = rolling.bitwiseXOR(F.shiftleft(F.get("hashes", i - back), 64 // WINDOW * back))
    return F.coalesce(F.shiftrightunsigned(rolling, 64 - CUT_BITS) == 0, F.lit(False))


def _chunks(docs: DataFrame) -> DataFrame:
    """A row for each chunk: the numbers and hashes of its lines, and 128 bits that stand for its content."""
    last = F.size("filled") - 1

    def chunk(end: Column, k: Column) -> Column:
        start = F.get("cuts", k)
        return F.struct(*[F.slice(name, start + 1, end - start + 1).alias(to) for name, to in (("filled", "at"), ("hashes", "hashes"))])

    return (
        docs.withColumn("lines", once(_lines("text")))
        .withColumn("filled", once(F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(r"\S"))))
        .where(last > 0)
        .withColumn("hashes", once(F.transform("filled", lambda i: _line_hash(F.get("lines", i)))))
        .withColumn("cuts", once(F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (i == last) | _is_cut(i))))
        .withColumn("chunk", F.explode(F.transform(F.slice("cuts", 2, F.size("cuts")), chunk)))
        .select(*OWN, "chunk.*")
        .select("*", F.xxhash64("hashes").alias("one"), F.xxhash64(F.lit(1), "hashes").alias("two"))
    )


def _likely_repeats(docs: DataFrame) -> DataFrame:
    """Chunks, and pairs of lines in chunks that differ, whose hashes occur more than once.

    ``at`` holds the numbers of their lines, ``n`` how many equal ones a row stands for.
    """
    chunks, key = _chunks(docs), ["one", "two"]
    distinct = stored(
        chunks.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct(*OWN, "at", "hashes")).alias("first")), "distinct_chunks"
    )
    copied = chunks.join(distinct.where("n > 1").select(*key), key)

    def pair(above: Column, k: Column) -> Column:
        below = F.get("first.at", k + 1)
        return F.struct(F.array(above, below).alias("at"), F.get("first.hashes", k).alias("one"), F.get("first.hashes", k + 1).alias("two"))

    above = F.slice("first.at", 1, F.size("first.at") - 1)
    pairs = distinct.select("first.row_id", "first.row_hash", "n", F.explode(F.transform(above, pair)).alias("pair")).select(*OWN, "n", "pair.*")
    common = pairs.groupBy(*key).agg(F.sum("n").alias("copies")).where("copies > 1").select(*key)
    return copied.select(*OWN, F.lit(True).alias("whole"), "at", F.lit(1).cast("long").alias("n")).union(
        pairs.join(common, key).select(*OWN, F.lit(False), "at", "n")
    )


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """The numbers of the lines that go, as ``gone``, for each document that loses any."""
    likely = _likely_repeats(docs).groupBy(*OWN).agg(F.collect_set(F.struct("whole", "at", "n")).alias("likely"))
    content = F.array_join(F.transform("at", lambda i: F.get("lines", i)), "\n")
    texts = stored(
        docs.join(likely, OWN)
        .withColumn("lines", once(_lines("text")))
        .select(*OWN, "lines", F.explode("likely").alias("part"))
        .select(*OWN, "lines", "part.*")
        .select(*OWN, "whole", "at", "n", content.alias("content")),
        "likely_repeats",
    )
    place = F.struct(*OWN, "at")
    # Stored, so that the join below can split a passage with very many copies over several tasks.
    repeated = stored(
        texts.groupBy("whole", "content").agg(F.sum("n").alias("copies"), F.min(place).alias("first")).where("copies > 1").drop("copies"),
        "repeated_passages",
    )
    lines = F.sequence(F.get("at", F.lit(0)), F.element_at("at", -1))
    later = place != F.col("first")
    covered = texts.join(repeated, ["whole", "content"]).groupBy(*OWN).agg(
        F.flatten(F.collect_list(F.when(later, lines))).alias("later"),
        F.flatten(F.collect_list(F.when(~later & ~F.col("whole"), lines))).alias("first"),
    )
    return covered.where(F.size("later") > 0).select(*OWN, F.array_except("later", "first").alias("gone"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Keep each passage of two or more lines only where it stands first, by document id and position.

    Returns every row and column of ``docs`` with ``text`` replaced; ``doc_id``
    and ``text`` must be among them. No document is dropped: a copy whose
    lines all stood elsewhere is left with an empty text, or the blank lines
    around them. Documents with one line that is not blank and null texts stay
    as they are. Null ids come before others. Rows with the same id and text
    are one document and stay alike.
    """
    gone = _repeated_lines(docs.select("text", *row_keys()))
    rows = docs.select(F.struct("*").alias("document"), *row_keys())
    joined = rows.join(gone, OWN, "left").withColumn("lines", once(_lines("document.text")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(kept)
    return joined.select(F.col("document").withField("text", text).alias("document")).select("document.*")
