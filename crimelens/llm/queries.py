"""The operations applied to the tables of a data folder, with the settings used in production.

Every function takes the session and the folder, reads whole tables and
returns one row per document, page or match as its operation defines.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm import (
    decontamination,
    fingerprints,
    language_model,
    licenses,
    line_chunks,
    mixing,
    near_duplicates,
    packing,
    page_text,
    repeated_text,
)
from crimelens.llm import toxicity as toxic_text
from crimelens.llm.lexical_search import search
from crimelens.llm.tables import read

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere too."""
    found = repeated_text.remove_repeats(read(spark, data_dir, "documents"), length=200)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles; the least id of each group is kept."""
    found = near_duplicates.near_duplicates(read(spark, data_dir, "documents"), words=4, percent=80)
    return found.select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file(), end_id=1, capacity=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def remainder(of: int) -> Column:
    """A fixed fold of the documents: the CRC-32 of the id written as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents; a fifth of them are held out of training."""
    return language_model.score_documents(read(spark, data_dir, "documents"), held_out=remainder(5) == 1)


# Documents that score this high or higher count as toxic.
TOXIC = 0.3


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxic_text.ToxicityModel:
    """A model that learns from the labelled documents outside the held-out quarter."""
    return toxic_text.train(docs, labels, learn=remainder(4) != 2)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document."""
    docs = read(spark, data_dir, "documents")
    model = toxicity_model(docs, read(spark, data_dir, "labels"))
    held_out = F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out")
    scored = docs.select("doc_id", held_out, toxic_text.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, exactly or with up to 15 % of their characters edited."""
    return decontamination.find_items(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), tolerance=0.15
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the multi-line passages that stand in an earlier one."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs).withColumn("n_chars", F.length("text"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents announce."""
    return licenses.find_licenses(read(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return page_text.extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    found = fingerprints.fingerprint_documents(read(spark, data_dir, "documents"))
    return found.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


# Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = [5, 2, 1]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at their target weights takes."""
    weights = F.array(*[F.lit(w) for w in SOURCE_WEIGHTS])
    return mixing.mix_sources(
        read(spark, data_dir, "documents"), lambda number: F.get(weights, (number % len(SOURCE_WEIGHTS)).cast("int")), max_copies=3
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=50)
