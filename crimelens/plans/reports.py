"""Read queries over the published tables, JSON output and partitioned storage.

These are the four read endpoints of the service expressed as DataFrame
queries (limited rows of the base table, the district ranking, the type
ranking and the type list), plus the JSON forms of their answers. Stored
tables keep no row order, so every ranking is sorted when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.operators.base import BASE_TABLE_SQL
from crimelens.operators.kpis import CRIMES_BY_DISTRICT_SQL
from crimelens.operators.ranking import count_desc_order, read_positions, store_in_order
from crimelens.schemas import (
    BASE_COLUMNS,
    BASE_SCHEMA,
    CRIMES_BY_CRIME_TYPE_SCHEMA,
    CRIMES_BY_DISTRICT_SCHEMA,
    DIFFERENT_CRIMES_SCHEMA,
)
from crimelens.sources.stored_tables import read_table, write_table


def _check_count(name: str, value: int) -> int:
    if value is None or int(value) < 0:
        raise ValueError(f"{name} must be a non-negative integer, got {value}")
    return int(value)


def get_data(spark: SparkSession, base_path: str, num_rows: int) -> DataFrame:
    """Any ``num_rows`` rows of the stored base table (all of them if it is shorter)."""
    n = _check_count("numRows", num_rows)
    return read_table(spark, base_path, BASE_SCHEMA).limit(n)


def get_crimes_by_district(spark: SparkSession, path: str, num_rows: int) -> DataFrame:
    """The ``num_rows`` districts with most base rows, ties by name, null last.

    Planned as a distributed top-k over the stored table.
    """
    n = _check_count("numRows", num_rows)
    table = read_table(spark, path, CRIMES_BY_DISTRICT_SCHEMA)
    return table.orderBy(*count_desc_order("districtName")).limit(n)


def get_crimes_by_crime_type(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored type ranking, most rows first, ties by type, null last."""
    return read_table(spark, path, CRIMES_BY_CRIME_TYPE_SCHEMA).orderBy(*count_desc_order("crimeType"))


def get_different_crimes(spark: SparkSession, path: str) -> DataFrame:
    """The stored list of distinct crime types."""
    return read_table(spark, path, DIFFERENT_CRIMES_SCHEMA)


def store_pages(base: DataFrame, path: str) -> None:
    """Store the base table in the fixed order that ``read_page`` serves.

    Rows are ordered by every column ascending, nulls last, text in byte
    order. The sort is done once; every page is then read from the store.
    """
    store_in_order(base, [F.col(c).asc_nulls_last() for c in BASE_COLUMNS], path)


def read_page(spark: SparkSession, path: str, page: int, page_size: int) -> DataFrame:
    """One page of a table stored by ``store_pages``, with positions; pages count from 1.

    Identical rows take consecutive positions. A page beyond the end is empty.
    """
    if page < 1 or page_size < 0:
        raise ValueError(f"page must be >= 1 and pageSize >= 0, got {page}, {page_size}")
    rows = read_positions(spark, path, (page - 1) * page_size + 1, page * page_size)
    return rows.select("position", *BASE_COLUMNS)


def _json(col: F.Column) -> F.Column:
    return F.to_json(col, {"ignoreNullFields": "false"})


def kpi_result_documents(different: DataFrame, by_district: DataFrame, by_type: DataFrame) -> DataFrame:
    """The three KPI answer documents as JSON: (document, json).

    Each document is one list, so it is assembled by a single aggregate over
    the KPI table (one row per type or district), never over base rows. The
    lists are sorted inside the aggregate; collect_list keeps null keys
    because each value is wrapped in a struct first.
    """
    crimes = different.agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("crimeType").isNull().alias("k0"), F.col("crimeType").alias("k1")))
        ).alias("l")
    ).select(
        F.lit("listOfCrimes").alias("document"),
        _json(F.struct(F.struct(F.transform("l", lambda x: x["k1"]).alias("listOfCrimes")).alias("json"))).alias("json"),
    )

    def ranked(df: DataFrame, key: str, name: str) -> DataFrame:
        items = F.struct(
            (-F.col("count")).alias("k0"),
            F.col(key).isNull().alias("k1"),
            F.col(key).alias("k2"),
            F.struct(F.col(key).alias(key), F.col("count").alias("count")).alias("v"),
        )
        return df.agg(F.array_sort(F.collect_list(items)).alias("l")).select(
            F.lit(name).alias("document"),
            _json(F.struct(F.struct(F.transform("l", lambda x: x["v"]).alias(name)).alias("json"))).alias("json"),
        )

    return crimes.unionByName(ranked(by_district, "districtName", "crimesByDistrict")).unionByName(
        ranked(by_type, "crimeType", "crimesByCrimeType")
    )


def data_document(spark: SparkSession, base_path: str, num_rows: int) -> DataFrame:
    """The get-data answer as one JSON document: any ``num_rows`` rows of the stored base table.

    The rows are limited before they meet in one task, so the document holds
    no more than was asked for. Nulls are written as null.
    """
    rows = get_data(spark, base_path, num_rows).agg(F.collect_list(F.struct(*BASE_COLUMNS)).alias("data"))
    return rows.select(F.lit("data").alias("document"), _json(F.struct(F.struct("data").alias("json"))).alias("json"))


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row to ``path`` (replacing it); nulls are written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written lines as text, one row per line, in column ``json``."""
    return spark.read.text(path).select(F.col("value").alias("json"))


def parse_base_json(lines: DataFrame) -> DataFrame:
    """Parse base-table JSON lines back into the base schema."""
    return lines.select(F.from_json("json", BASE_SCHEMA).alias("r")).select("r.*")


# Prefix that keeps every district a valid, non-empty folder name: Spark would
# otherwise store '' in the same folder as null.
_DISTRICT_KEY_PREFIX = "d_"


def store_base_by_district(base: DataFrame, path: str) -> None:
    """Store the base table in one folder per district, replacing any earlier version.

    The folder key is the district name behind a fixed prefix, so '' gets its
    own folder; the district name itself stays a data column, exact in case
    and spacing. A rebalance on the key clusters rows by district so tasks
    write few files, and lets adaptive execution split a district that holds
    a large share of the rows over several tasks.
    """
    keyed = base.withColumn("districtKey", F.concat(F.lit(_DISTRICT_KEY_PREFIX), F.col("districtName")))
    write_table(keyed.hint("rebalance", "districtKey"), path, partition_by=["districtKey"])


def read_base_by_district(spark: SparkSession, path: str, district: str | None = None) -> DataFrame:
    """Read the district-partitioned base table, whole or for one district.

    Asking for one district prunes the scan to that district's folder.
    """
    table = read_table(spark, path)
    if district is not None:
        table = table.where(F.col("districtKey") == F.lit(_DISTRICT_KEY_PREFIX + district))
    return table.select([F.col(f.name).cast(f.dataType) for f in BASE_SCHEMA.fields])


def store_with_column_order(df: DataFrame, path: str, columns: list[str]) -> None:
    """Store ``df`` with its columns in the given order (readers bind by name)."""
    write_table(df.select(*columns), path)


# Expected-result SQL (DuckDB dialect) over street_reports and crime_outcomes.

GET_CRIMES_BY_DISTRICT_SQL = f"""
SELECT districtName, count FROM ({CRIMES_BY_DISTRICT_SQL})
ORDER BY count DESC, districtName ASC NULLS LAST LIMIT 10
"""

PAGED_BASE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY crimeId ASC NULLS LAST, districtName ASC NULLS LAST,
                                     latitude ASC NULLS LAST, longitude ASC NULLS LAST,
                                     crimeType ASC NULLS LAST, lastOutcome ASC NULLS LAST) AS position,
         crimeId, districtName, latitude, longitude, crimeType, lastOutcome
  FROM ({BASE_TABLE_SQL})
) WHERE position BETWEEN 101 AND 150
"""
