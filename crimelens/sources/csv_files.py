"""Readers for the monthly street and outcome CSV files.

Files carry one header line, whose names are ignored: columns bind by position
to the fixed schemas. Parsing stays PERMISSIVE, so an unparsable coordinate
becomes null while the rest of its row is kept, short rows are padded with
nulls and long rows truncated. Empty and quoted-empty fields read as null.

Each path (or glob) goes straight to Spark's reader, so callers keep street
and outcome files apart. To pick files out of a deep tree, pass
``recursiveFileLookup="true"`` together with a ``pathGlobFilter``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.schemas import OUTCOMES_SCHEMA, SOURCE_FILE, STREET_SCHEMA

_DEFAULT_OPTIONS = {"header": "true", "sep": ",", "mode": "PERMISSIVE"}


def _read(spark: SparkSession, paths, schema, options: dict | None) -> DataFrame:
    opts = dict(_DEFAULT_OPTIONS)
    opts.update(options or {})
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(schema).options(**opts).csv(list(paths))


def read_street_csv(spark: SparkSession, paths, options: dict | None = None) -> DataFrame:
    """Street report files under the twelve-column street schema."""
    return _read(spark, paths, STREET_SCHEMA, options)


def read_outcomes_csv(spark: SparkSession, paths, options: dict | None = None) -> DataFrame:
    """Outcome files under the ten-column outcomes schema."""
    return _read(spark, paths, OUTCOMES_SCHEMA, options)


def with_source_file(df: DataFrame, name: str = SOURCE_FILE) -> DataFrame:
    """Tag each row with the full path of the file it was read from.

    Uses the hidden ``_metadata`` column of the file scan, so later filters
    still reach the scan. Must be applied directly to a file-scan DataFrame.
    Paths are URI-encoded: a space appears as '%20'.
    """
    return df.withColumn(name, F.col("_metadata.file_path"))


def with_file_name(df: DataFrame, name: str = "fileName") -> DataFrame:
    """Tag each row with the name, without folders, of the file it was read from."""
    return df.withColumn(name, F.col("_metadata.file_name"))
