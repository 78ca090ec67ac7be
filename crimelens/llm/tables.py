"""Reading the text tables and keeping intermediate tables.

An intermediate table is written once to the session's shared checkpoint
folder and read again. A lost executor then costs only the tasks it ran, and
Spark plans each later join from the stored rows, so that it can split a join
partition that one frequent key has made large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.session import work_folder
from crimelens.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# Makes Spark delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared folder.

    What Spark shuffled for them is deleted at once. Otherwise it would fill the
    disks until the garbage collector of the driver happens to run.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def once(value: Column) -> Column:
    """A column that is worked out once for each row, however often it is used.

    Spark may copy a column's expression to each place that refers to it, also
    into functions that run for every element of an array. It leaves alone
    what comes from exploding an array, here one with a single element.
    """
    return F.explode(F.array(value))


def row_keys(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Columns ``row_id`` and ``row_hash``, which tell a row by its id and text.

    They hold for null and repeated ids. Rows equal in both are one document
    that was read twice, and get the same result.
    """
    return [
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63) + 1)).alias("row_id"),
        F.xxhash64(F.col(text_col), F.col(id_col).isNull()).alias("row_hash"),
    ]
