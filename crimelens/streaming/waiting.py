"""Reports and outcomes that wait for each other while both arrive as streams.

A micro-batch stores its reports and its outcomes, counted by id, file day and
text, in tables that are split into buckets by crime id. One join of the two
tables, bucket by bucket, then gives the base rows that the micro-batch completes:
new pairs, and reports for which no outcome can arrive any more. Only the rows of
the micro-batch are sent over the network. Rows for which that time has passed are
not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.columns import has_id, resolve_last_outcome
from crimelens.operators.base import PROJECTED_COLUMNS, expand_rows
from crimelens.schemas import BASE_COLUMNS
from crimelens.sources.bucketed_steps import BucketedSteps, batch_step
from crimelens.sources.stored_tables import write_table

REPORTS = (
    "crimeId string, districtName string, latitude double, longitude double, crimeType string, "
    "lastOutcomeCategory string, day int"
)
OUTCOMES = "crimeId string, outcomeType string, day int, n long"


class WaitingRows(BucketedSteps):
    """The folder of the reports and outcomes that one pair of streams has brought."""

    def _reached(self, batch: DataFrame, batch_id: int) -> tuple[int | None, int | None]:
        """The day that both streams had reached before the previous micro-batch, and before this one.

        None stands for no day: one of the streams had brought nothing yet.
        """
        write_table(batch.groupBy("kind").agg(F.max("day").alias("newest")), self.folder("newest", batch_step(batch_id)))
        stored = batch.sparkSession.read.schema("kind string, newest int, step string").parquet(f"{self.root}/newest")
        kinds = (
            stored.where(F.col("step") < batch_step(batch_id))
            .groupBy("kind")
            .agg(
                F.max(F.when(F.col("step") < batch_step(max(batch_id - 1, 0)), F.col("newest"))).alias("before"),
                F.max("newest").alias("now"),
            )
            .collect()
        )
        days = ([row[name] for row in kinds] for name in ("before", "now"))
        before, now = (min(found) if len(found) == 2 and None not in found else None for found in days)
        return before, now

    def _store_batch(self, spark: SparkSession, rows: DataFrame, step: str) -> tuple[DataFrame, DataFrame]:
        """Store the rows of one micro-batch and return all reports and outcomes up to it."""
        street, told = (rows.where(F.col("kind") == kind) for kind in ("street", "outcome"))
        reports, outcomes = self._bucketed(spark, "reports", REPORTS), self._bucketed(spark, "outcomes", OUTCOMES)
        self._store(street.select(*PROJECTED_COLUMNS, "day"), reports, step)
        self._store(told.groupBy("crimeId", "outcomeType", "day").agg(F.count(F.lit(1)).alias("n")), outcomes, step)
        so_far = F.col("step") <= step
        return spark.table(reports).where(so_far), spark.table(outcomes).where(so_far)

    def add(self, batch: DataFrame, batch_id: int, horizon: int) -> DataFrame:
        """Take in one micro-batch and return the base rows that it completes.

        ``batch`` holds rows of both kinds, "street" and "outcome", with the
        ``day`` of their file, counted from 1970. Rows without a day, and rows
        more than ``horizon`` days older than what both streams had reached
        before, take no part. A report and an outcome pair if their files lie no
        more than ``horizon`` days apart. Taking in the last micro-batch again
        gives the same rows.
        """
        step = batch_step(batch_id)
        before, now = self._reached(batch, batch_id)
        rows = batch.where(has_id("crimeId") & F.col("day").isNotNull())
        if now is not None:
            rows = rows.where(F.col("day") >= now - horizon)
        reports, outcomes = self._store_batch(batch.sparkSession, rows, step)
        if before is not None:
            # Older reports were released earlier, and older outcomes are too old for the others.
            reports = reports.where(F.col("day") >= before - 2 * horizon)
            outcomes = outcomes.where(F.col("day") >= before - 3 * horizon)
        # An outcome may still come ``horizon`` days late, for a report that is ``horizon`` days older.
        released = F.lit(False) if now is None else F.col("s.day") < now - 2 * horizon
        near = F.abs(F.col("s.day") - F.col("o.day")) <= horizon
        joined = reports.alias("s").join(outcomes.alias("o"), (F.col("s.crimeId") == F.col("o.crimeId")) & near, "left")
        complete = joined.where(
            F.when(F.col("o.step").isNull(), released).otherwise(F.greatest("s.step", "o.step") == step)
        ).select(
            *[f"s.{name}" for name in BASE_COLUMNS[:-1]],
            resolve_last_outcome("outcomeType", "lastOutcomeCategory").alias("lastOutcome"),
            F.coalesce("n", F.lit(1)).alias("rows"),
        )
        return expand_rows(complete).select(*BASE_COLUMNS)
