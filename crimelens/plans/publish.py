"""The batch job that publishes the base table and its three KPI tables.

``publish_crime_tables`` builds the base table once and stores it, then
derives the KPIs from the *stored* base table: one scan of two columns counts
its rows by district and crime type, both rankings are sums of these counts, and
the distinct type list is read off the small type-count table. Every store
replaces its table completely, so a rerun (also after a stop partway
through) leaves exactly the four tables of the last complete run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.operators.base import BASE_TABLE_SQL, build_base_table
from crimelens.schemas import (
    BASE_SCHEMA,
    CRIMES_BY_CRIME_TYPE_SCHEMA,
    CRIMES_BY_DISTRICT_SCHEMA,
    DIFFERENT_CRIMES_SCHEMA,
    SOURCE_FILE,
)
from crimelens.sources.stored_tables import read_table, write_table


@dataclass(frozen=True)
class PublishedPaths:
    """Where the four published tables live."""

    base: str
    different_crimes: str
    crimes_by_district: str
    crimes_by_crime_type: str

    @classmethod
    def under(cls, root: str) -> "PublishedPaths":
        root = root.rstrip("/")
        return cls(
            base=f"{root}/base",
            different_crimes=f"{root}/different_crimes",
            crimes_by_district=f"{root}/crimes_by_district",
            crimes_by_crime_type=f"{root}/crimes_by_crime_type",
        )


def publish_crime_tables(
    spark: SparkSession, street: DataFrame, outcomes: DataFrame, paths: PublishedPaths, path_col: str = SOURCE_FILE
) -> DataFrame:
    """Store base, different_crimes, crimes_by_district and crimes_by_crime_type.

    Returns (tableName, rowCount) of each stored table as read back.
    """
    store_with_kpis(spark, build_base_table(street, outcomes, path_col), paths)
    return stored_row_counts(spark, paths)


def store_with_kpis(spark: SparkSession, rows: DataFrame, paths: PublishedPaths) -> None:
    """Store ``rows`` as the base table, then the three KPI tables counted from what was stored."""
    write_table(rows, paths.base)
    base = read_table(spark, paths.base, BASE_SCHEMA)

    # At most one row for each district and crime type, however large the base table is.
    counts = base.groupBy("districtName", "crimeType").agg(F.count(F.lit(1)).alias("count")).persist()
    try:
        for column, path in (("districtName", paths.crimes_by_district), ("crimeType", paths.crimes_by_crime_type)):
            write_table(counts.groupBy(column).agg(F.sum("count").alias("count")), path)
    finally:
        counts.unpersist()

    types = read_table(spark, paths.crimes_by_crime_type, CRIMES_BY_CRIME_TYPE_SCHEMA).select("crimeType")
    write_table(types, paths.different_crimes)


def stored_row_counts(spark: SparkSession, paths: PublishedPaths) -> DataFrame:
    """(tableName, rowCount) of the four published tables, read back from storage."""
    counts = [
        ("base", read_table(spark, paths.base, BASE_SCHEMA).count()),
        ("different_crimes", read_table(spark, paths.different_crimes, DIFFERENT_CRIMES_SCHEMA).count()),
        ("crimes_by_district", read_table(spark, paths.crimes_by_district, CRIMES_BY_DISTRICT_SCHEMA).count()),
        ("crimes_by_crime_type", read_table(spark, paths.crimes_by_crime_type, CRIMES_BY_CRIME_TYPE_SCHEMA).count()),
    ]
    return spark.createDataFrame(counts, "tableName string, rowCount bigint")


# Expected-result SQL (DuckDB dialect): name and row count of each published table.
PUBLISH_CRIME_TABLES_SQL = f"""
WITH b AS ({BASE_TABLE_SQL})
SELECT 'base' AS tableName, count(*) AS rowCount FROM b
UNION ALL SELECT 'different_crimes', count(DISTINCT coalesce(crimeType, chr(0))) FROM b
UNION ALL SELECT 'crimes_by_district', count(DISTINCT districtName) FROM b
UNION ALL SELECT 'crimes_by_crime_type', count(DISTINCT coalesce(crimeType, chr(0))) FROM b
"""
