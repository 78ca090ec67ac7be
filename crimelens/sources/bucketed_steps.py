"""Stored tables that grow step by step and are split into buckets by crime id.

Each step lies in a folder of its own, so that storing it again replaces just
its rows. Joins by crime id meet bucket by bucket, without sending what is stored
over the network.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def batch_step(batch_id: int) -> str:
    """A micro-batch's step name; all are equally long and start with a letter, so that they sort as text."""
    return f"b{batch_id:012d}"


@dataclass(frozen=True)
class BucketedSteps:
    """The folder of such tables. ``buckets`` stays as it was when the first step was added."""

    root: str
    buckets: int = 48

    def folder(self, part: str, step: str) -> str:
        return f"{self.root.rstrip('/')}/{part}/step={step}"

    def _bucketed(self, spark: SparkSession, part: str, columns: str) -> str:
        """The name under which the session's catalog knows one of the bucketed tables."""
        path = f"{self.root.rstrip('/')}/{part}"
        name = f"growing_{part}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        if not spark.catalog.tableExists(name):
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {name} ({columns}, step string) USING parquet PARTITIONED BY (step) "
                f"CLUSTERED BY (crimeId) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            # Take in the steps that an earlier session stored.
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
            spark.catalog.recoverPartitions(name)
        return name

    def _store(self, rows: DataFrame, table: str, step: str) -> None:
        """Replace the rows of one step, with one file for each bucket."""
        spark = rows.sparkSession
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (step = '{step}') SELECT * FROM {{rows}}",
            rows=rows.repartition(self.buckets, "crimeId"),
        )
