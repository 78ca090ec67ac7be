"""Accounting for every input row after a publish, file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.columns import has_id
from crimelens.operators.base import filter_null_ids
from crimelens.schemas import SOURCE_FILE
from crimelens.session import work_folder
from crimelens.sources.stored_tables import read_table, write_table


class ReconciliationError(ValueError):
    """The stored base table does not hold the rows that the input files account for."""


def _files(rows: DataFrame, others: DataFrame, table: str, alone: int) -> DataFrame:
    """One row per file; a row without a partner in the other table stands for ``alone`` base rows."""
    partners = filter_null_ids(others).groupBy("crimeId").agg(F.count(F.lit(1)).alias("partners"))
    per_id = rows.groupBy(SOURCE_FILE, "crimeId").agg(F.count(F.lit(1)).alias("rows")).join(partners, "crimeId", "left")
    named, matched = F.coalesce(has_id("crimeId"), F.lit(False)), F.col("partners").isNotNull()

    def total(condition, value=F.col("rows")):
        return F.sum(F.when(condition, value).otherwise(0))

    return per_id.groupBy(SOURCE_FILE).agg(
        F.sum("rows").alias("rows"),
        total(~named).alias("withoutId"),
        total(matched).alias("matched"),
        total(named & ~matched).alias("unmatched"),
        total(named, F.col("rows") * F.coalesce("partners", F.lit(alone))).alias("baseRows"),
    ).select(F.lit(table).alias("tableName"), "*")


def reconcile_input_files(spark: SparkSession, street: DataFrame, outcomes: DataFrame, base_path: str) -> DataFrame:
    """For every input file: rows dropped, matched and unmatched, and the base rows that came of it.

    Raises ``ReconciliationError`` unless the base rows of all street files
    add up to the rows of the base table stored at ``base_path``.
    """
    path = work_folder(spark, "reconciled-files")
    write_table(_files(street, outcomes, "street_reports", 1).union(_files(outcomes, street, "crime_outcomes", 0)), path)
    files = read_table(spark, path)
    expected = files.where("tableName = 'street_reports'").agg(F.coalesce(F.sum("baseRows"), F.lit(0))).first()[0]
    stored = read_table(spark, base_path).count()
    if stored != expected:
        raise ReconciliationError(f"{base_path} holds {stored} rows, but the input files account for {expected}")
    return files


# Expected-result SQL (DuckDB dialect) over street_reports and crime_outcomes.
RECONCILE_INPUT_FILES_SQL = """
WITH m AS (SELECT crimeId, count(*) AS n FROM street_reports WHERE crimeId <> '' GROUP BY crimeId),
n AS (SELECT crimeId, count(*) AS n FROM crime_outcomes WHERE crimeId <> '' GROUP BY crimeId),
r AS (
  SELECT 'street_reports' AS tableName, sourceFile, s.crimeId, n.n, coalesce(n.n, 1) AS made FROM street_reports s LEFT JOIN n USING (crimeId)
  UNION ALL SELECT 'crime_outcomes', sourceFile, o.crimeId, m.n, coalesce(m.n, 0) FROM crime_outcomes o LEFT JOIN m USING (crimeId))
SELECT tableName, sourceFile, count(*) AS rows, count(*) FILTER (coalesce(crimeId, '') = '') AS withoutId, count(n) AS matched,
       count(*) FILTER (crimeId <> '' AND n IS NULL) AS unmatched, coalesce(sum(made) FILTER (crimeId <> ''), 0)::BIGINT AS baseRows
FROM r GROUP BY tableName, sourceFile
"""
