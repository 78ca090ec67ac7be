"""A stored base table that is kept current step by step, a step being a month or a batch of files.

Each step adds its reports and its outcomes, counted by id and text, to two
tables that are split into buckets by crime id, and the *pairs* of a report and
an outcome that it completes to a third. Nothing stored is written again. Pairs
never change once both have arrived; a report stands in the base table by
itself as long as no outcome of its id is stored. An outcome that comes before
its report waits.

Joins by crime id meet bucket by bucket. So a step sends only its own rows over
the network, not all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crimelens.functions.columns import resolve_last_outcome
from crimelens.operators.base import expand_rows, outcome_type_counts, project_columns
from crimelens.schemas import BASE_COLUMNS, BASE_SCHEMA, SOURCE_FILE, VALID_MONTHS
from crimelens.sources.bucketed_steps import BucketedSteps
from crimelens.sources.stored_tables import write_table

REPORTS = "crimeId string, districtName string, latitude double, longitude double, crimeType string, lastOutcomeCategory string"
OUTCOMES = "crimeId string, outcomeType string, n long"


class GrowingBase(BucketedSteps):
    """The folder of a base table that grows by steps, whose names sort in the order of processing."""

    def _reports(self, spark: SparkSession) -> DataFrame:
        return spark.table(self._bucketed(spark, "reports", REPORTS))

    def _outcomes(self, spark: SparkSession) -> DataFrame:
        return spark.table(self._bucketed(spark, "outcomes", OUTCOMES))

    def read(self, spark: SparkSession, step: str) -> DataFrame:
        """The base table as it was after ``step``."""
        schema = T.StructType([*BASE_SCHEMA.fields, T.StructField("step", T.StringType())])
        so_far = F.col("step") <= step
        pairs = spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/pairs").where(so_far)
        still_open = self._reports(spark).where(so_far).join(self._outcomes(spark).where(so_far), "crimeId", "left_anti")
        return pairs.select(*BASE_COLUMNS).unionByName(
            still_open.withColumnRenamed("lastOutcomeCategory", "lastOutcome").select(*BASE_COLUMNS)
        )

    def add(
        self, street: DataFrame, outcomes: DataFrame, step: str, previous: str | None, path_col: str = SOURCE_FILE
    ) -> DataFrame:
        """Merge the rows of one step and return the base table after it.

        ``previous`` names the step before, if there is one. What the step
        stored before is replaced, so processing it again changes nothing, also
        after a stop partway.
        """
        spark = street.sparkSession
        self._store(project_columns(street, path_col), self._bucketed(spark, "reports", REPORTS), step)
        self._store(outcome_type_counts(outcomes), self._bucketed(spark, "outcomes", OUTCOMES), step)

        reports, told = self._reports(spark), self._outcomes(spark)
        new, so_far = F.col("step") == step, F.col("step") <= step
        pairs = reports.where(new).drop("step").join(told.where(so_far).drop("step"), "crimeId")
        if previous is not None:
            earlier = reports.where(F.col("step") <= previous).drop("step")
            # Only the new outcomes, which are few, are held in memory; the earlier reports need no sorting.
            pairs = pairs.unionByName(earlier.join(told.where(new).drop("step").hint("shuffle_hash"), "crimeId"))
        last = resolve_last_outcome("outcomeType", "lastOutcomeCategory").alias("lastOutcome")
        rows = pairs.select(*BASE_COLUMNS[:-1], last, F.col("n").alias("rows"))
        write_table(expand_rows(rows).select(*BASE_COLUMNS), self.folder("pairs", step))
        return self.read(spark, step)


def merge_late_outcomes(street: DataFrame, outcomes: DataFrame, root: str, months: list[str] | None = None) -> DataFrame:
    """Process the files month by month (by the month folder of each file) and return the final base table."""
    base, previous = GrowingBase(root), None
    for month in months or VALID_MONTHS:
        # The same test as "month folder == month", written as a prefix match
        # so Parquet can skip row groups of other months.
        in_month = F.col(SOURCE_FILE).startswith(f"{month}/") | (F.col(SOURCE_FILE) == F.lit(month))
        base.add(street.where(in_month), outcomes.where(in_month), month, previous)
        previous = month
    return base.read(street.sparkSession, previous)
