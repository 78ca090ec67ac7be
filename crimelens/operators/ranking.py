"""Global positions over a sorted table without funnelling it through one task.

Spark's ``row_number()`` over an unpartitioned window moves every row into a
single partition. ``with_positions`` instead range-partitions and sorts the
table, numbers the rows of each partition, and adds the row count of all
earlier partitions. The offsets table holds one row per partition, so it is
bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.session import work_folder

# monotonically_increasing_id() holds the partition number above this bit and
# the row's number within its partition below it.
_PARTITION_SHIFT = 33


def store_in_order(df: DataFrame, order: list[Column], path: str) -> None:
    """Store ``df`` sorted by ``order`` at the new folder ``path``, ready for positions."""
    df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)


def _rows_before(ordered: DataFrame) -> DataFrame:
    """``_partition, _size, _before``: rows in each stored partition and in all earlier ones."""
    partition = F.shiftright("_row", _PARTITION_SHIFT)
    sizes = ordered.groupBy(partition.alias("_partition")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order``; ties get consecutive positions.

    The rows are sorted and numbered once and stored in the session's shared
    work area. Partition sizes come from the stored rows, so they always
    belong to the same sort. Every value comes back unchanged, NaN and nulls
    included.
    """
    path = work_folder(df.sparkSession, "positions")
    store_in_order(df, order, path)
    ordered = df.sparkSession.read.parquet(path)
    within = F.col("_row").bitwiseAND((1 << _PARTITION_SHIFT) - 1)
    return (
        ordered.withColumn("_partition", F.shiftright("_row", _PARTITION_SHIFT))
        .join(F.broadcast(_rows_before(ordered)), "_partition")
        .select(*[F.col(c) for c in df.columns], (F.col("_before") + within + 1).alias(name))
    )


def read_positions(spark: SparkSession, path: str, first: int, last: int, name: str = "position") -> DataFrame:
    """Rows ``first`` to ``last`` (from 1) of a table that ``store_in_order`` has written.

    The positions are turned into ranges of stored row numbers, which the
    scan uses to skip all other parts of the table.
    """
    ordered = spark.read.parquet(path)
    columns = [c for c in ordered.columns if c != "_row"]
    wanted, position = F.lit(False), F.lit(None).cast("long")
    touched = _rows_before(ordered).where((F.col("_before") < last) & (F.col("_before") + F.col("_size") >= first))
    for part in touched.collect():
        start = part["_partition"] << _PARTITION_SHIFT
        low, high = start + max(first - part["_before"], 1) - 1, start + min(last - part["_before"], part["_size"]) - 1
        inside = F.col("_row").between(low, high)
        wanted = wanted | inside
        position = F.when(inside, F.col("_row") - start + part["_before"] + 1).otherwise(position)
    return ordered.where(wanted).select(position.alias(name), *columns)


def count_desc_order(key: str) -> list[Column]:
    """Most rows first; ties by key ascending in byte order, null last."""
    return [F.col("count").desc(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with their positions 1..k.

    The limit is planned as a distributed top-k (each task keeps its best k),
    and only those k rows are numbered.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))
