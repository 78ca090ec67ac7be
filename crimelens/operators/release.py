"""Crime counts for open release that never single out a few crimes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.operators.base import filter_null_ids
from crimelens.session import work_folder
from crimelens.sources.stored_tables import read_table, write_table

# From the finest level to the coarsest: its name, and the column that holds its places.
LEVELS = [("area", "LSOAcode"), ("force", "reportedBy"), ("all", None)]


def anonymous_area_counts(street: DataFrame, k: int = 5) -> DataFrame:
    """Distinct crimes by place, month and type, in the finest detail with at least ``k`` crimes a group.

    Groups of ``k`` or more distinct crimes are released by small area. The
    rows left over, and those without an area, are grouped afresh by force,
    and what is still left for the whole country. Groups below ``k`` at the
    last level appear nowhere. Every street row stands behind at most one
    released count.
    """
    spark = street.sparkSession
    left = filter_null_ids(street).select("crimeId", "LSOAcode", "reportedBy", "month", "crimeType").distinct()
    released = []
    for level, column in LEVELS:
        left = left.withColumn("place", F.col(column) if column else F.lit(None).cast("string"))
        taking_part = left.where("place is not null") if column else left
        groups = taking_part.groupBy("place", "month", "crimeType").agg(F.countDistinct("crimeId").alias("crimes"))
        path = work_folder(spark, f"released-{level}")
        write_table(groups.where(F.col("crimes") >= k), path)
        done = read_table(spark, path)
        released.append(done.select(F.lit(level).alias("level"), "place", "month", "crimeType", "crimes"))
        same = [left[c].eqNullSafe(done[c]) for c in ("place", "month", "crimeType")]
        left = left.join(done, same, "left_anti")
    return released[0].union(released[1]).union(released[2])


# Expected-result SQL (DuckDB dialect) over street_reports.
ANONYMOUS_AREA_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT crimeId, LSOAcode, reportedBy, month, crimeType FROM street_reports WHERE crimeId <> ''),
a AS (SELECT LSOAcode AS place, month, crimeType, count(DISTINCT crimeId) AS crimes FROM r WHERE LSOAcode IS NOT NULL
      GROUP BY ALL HAVING crimes >= 5),
r2 AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.place = r.LSOAcode AND a.month IS NOT DISTINCT FROM r.month
                                         AND a.crimeType IS NOT DISTINCT FROM r.crimeType)),
f AS (SELECT reportedBy AS place, month, crimeType, count(DISTINCT crimeId) AS crimes FROM r2 WHERE reportedBy IS NOT NULL
      GROUP BY ALL HAVING crimes >= 5),
r3 AS (SELECT * FROM r2 WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.place = r2.reportedBy AND f.month IS NOT DISTINCT FROM r2.month
                                          AND f.crimeType IS NOT DISTINCT FROM r2.crimeType))
SELECT 'area' AS level, * FROM a
UNION ALL SELECT 'force', * FROM f
UNION ALL SELECT 'all', NULL, month, crimeType, count(DISTINCT crimeId) AS crimes FROM r3 GROUP BY month, crimeType HAVING crimes >= 5
"""
