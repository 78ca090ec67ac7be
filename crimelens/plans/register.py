"""The crime register: one clean row per crime, with KPI tables that count crimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.columns import district_from_path, file_month, resolve_last_outcome
from crimelens.operators.base import DISTRICT_FROM_SOURCE_FILE_SQL, filter_null_ids
from crimelens.operators.quality import canonical_text
from crimelens.plans.publish import PublishedPaths, store_with_kpis
from crimelens.schemas import BASE_COLUMNS, BASE_SCHEMA, SOURCE_FILE
from crimelens.sources.stored_tables import read_table


def crime_register(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per crime id, in the columns of the base table.

    Place and type are those of the newest street row; among rows of one file
    month the greatest wins, comparing status, type, coordinates and district
    in turn. The outcome is that of the newest outcome row that names one,
    else the newest street row's status. Crime types are trimmed and
    lower-cased, so that variants of one type count together.
    """
    newest = F.struct(
        file_month(SOURCE_FILE).alias("fileMonth"),
        "lastOutcomeCategory",
        canonical_text(F.col("crimeType")).alias("crimeType"),
        "latitude",
        "longitude",
        district_from_path(SOURCE_FILE).alias("districtName"),
    )
    facts = filter_null_ids(street).groupBy("crimeId").agg(F.max(newest).alias("report"))
    last = F.max(F.struct(file_month(SOURCE_FILE).alias("fileMonth"), "outcomeType")).alias("outcome")
    told = filter_null_ids(outcomes).where("outcomeType is not null").groupBy("crimeId").agg(last)
    rows = facts.join(told, "crimeId", "left").select("crimeId", "report.*", "outcome.outcomeType")
    return rows.withColumn("lastOutcome", resolve_last_outcome()).select(*BASE_COLUMNS)


def publish_crime_register(spark: SparkSession, street: DataFrame, outcomes: DataFrame, paths: PublishedPaths) -> DataFrame:
    """Store the register and its three KPI tables, replacing earlier ones, and return the register."""
    store_with_kpis(spark, crime_register(street, outcomes), paths)
    return read_table(spark, paths.base, BASE_SCHEMA)


# Expected-result SQL (DuckDB dialect) over street_reports and crime_outcomes.
CRIME_REGISTER_SQL = rf"""
WITH s AS (
  SELECT crimeId, split_part(sourceFile, '/', 1) AS fileMonth, lastOutcomeCategory, latitude, longitude,
         lower(regexp_replace(crimeType, '^\s+|\s+$', '', 'g')) AS crimeType, {DISTRICT_FROM_SOURCE_FILE_SQL} AS districtName
  FROM street_reports WHERE crimeId <> ''
  QUALIFY row_number() OVER (PARTITION BY crimeId ORDER BY fileMonth DESC, lastOutcomeCategory DESC NULLS LAST, crimeType DESC NULLS LAST,
                                                           latitude DESC NULLS LAST, longitude DESC NULLS LAST, districtName DESC) = 1),
o AS (
  SELECT crimeId, outcomeType FROM crime_outcomes WHERE outcomeType IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crimeId ORDER BY split_part(sourceFile, '/', 1) DESC, outcomeType DESC) = 1)
SELECT crimeId, districtName, latitude, longitude, crimeType, coalesce(outcomeType, lastOutcomeCategory) AS lastOutcome
FROM s LEFT JOIN o USING (crimeId)
"""
