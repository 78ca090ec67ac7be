"""The publish job run continuously over arriving street and outcome files.

Both file streams are read as one query (a union tagged with the row kind),
so each micro-batch holds the newly landed files of both kinds. For every
micro-batch the job

1. adds the batch as a step to the growing base table (``plans/merge.py``),
   which joins only what the batch's rows touch, and replaces that step if the
   batch is replayed,
2. replaces the four published tables from it. They lie where the batch
   publish job stores them, so the same readers serve both.

Progress is recorded in the streaming checkpoint: after a stop, the job
resumes with the first file not yet committed, and a batch that was running
when the job stopped is replayed with the same files and the same outcome.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crimelens.plans.merge import GrowingBase
from crimelens.plans.publish import PublishedPaths, store_with_kpis
from crimelens.schemas import SOURCE_FILE
from crimelens.sources.bucketed_steps import batch_step


@dataclass(frozen=True)
class IngestFolders:
    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def growing(self) -> GrowingBase:
        return GrowingBase(self._p("growing"))

    @property
    def published(self) -> PublishedPaths:
        return PublishedPaths.under(self.root)


def _tagged(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Both streams as one, with only the columns that the base table is made of."""
    s = street.select(
        F.lit("street").alias("kind"), "crimeId", "latitude", "longitude", "crimeType", "lastOutcomeCategory", SOURCE_FILE
    )
    o = outcomes.select(F.lit("outcome").alias("kind"), "crimeId", "outcomeType")
    return s.unionByName(o, allowMissingColumns=True)


def _previous_step(spark: SparkSession, base: GrowingBase, step: str) -> str | None:
    """The newest step that an earlier batch completed, if any."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    # A step's pairs are stored last.
    root = jvm.org.apache.hadoop.fs.Path(base.folder("pairs", step)).getParent()
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    complete = [
        status.getPath().getName().removeprefix("step=")
        for status in fs.listStatus(root)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    ]
    return max((name for name in complete if name < step), default=None)


def publish_batch(spark: SparkSession, folders: IngestFolders, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of new street and outcome rows into the published tables."""
    base, step = folders.growing, batch_step(batch_id)
    street, outcomes = (batch.where(F.col("kind") == kind) for kind in ("street", "outcome"))
    batch.persist()
    try:
        rows = base.add(street, outcomes, step, _previous_step(spark, base, step))
    finally:
        batch.unpersist()
    store_with_kpis(spark, rows, folders.published)


def ingest_new_month_files(
    spark: SparkSession, street: DataFrame, outcomes: DataFrame, folders: IngestFolders, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous publish job over the street and outcome file streams."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish_batch(spark, folders, batch, batch_id)

    writer = _tagged(street, outcomes).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
