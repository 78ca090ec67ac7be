"""Loaders for the street-crime tables kept as Parquet in one folder.

``street_reports`` and ``crime_outcomes`` hold the rows of the monthly CSV
files as they arrived, with ``sourceFile`` naming the file each row came
from. ``police_districts`` lists the police forces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STREET_REPORTS = "street_reports"
CRIME_OUTCOMES = "crime_outcomes"
POLICE_DISTRICTS = "police_districts"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def street_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, STREET_REPORTS))


def crime_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, CRIME_OUTCOMES))


def police_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, POLICE_DISTRICTS))
