"""Stored Parquet tables: full replacement on write, typed reads.

Tables are addressed by path. A write replaces the whole table; a read binds
columns by name to a declared schema and fails with ``TableNotFoundError``
naming the path when nothing is stored there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableNotFoundError(FileNotFoundError):
    """No stored table exists at the given path."""

    def __init__(self, path: str):
        super().__init__(f"Path {path} does not exist")
        self.path = path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with the rows of ``df``.

    Overwrite mode removes every file of the earlier version, so no row of a
    previous run remains; writing the same rows twice gives the same table.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table, binding its columns by name to ``schema``.

    The result has exactly the columns of ``schema`` in its order, cast to its
    types. Raises ``TableNotFoundError`` when no table is stored at ``path``.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise TableNotFoundError(path) from exc
        raise
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
