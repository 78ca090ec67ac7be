"""The three published KPIs and the cross-tabulations built on the base table.

All counts are of base rows (the fanned-out join), computed from the
run-length form of the base table: counts are sums of ``rows`` and the
fan-out is never materialised. Text keys are taken exactly, null is a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimelens.operators.base import BASE_TABLE_SQL, filter_null_ids, report_weights, weighted_base
from crimelens.operators.ranking import count_desc_order, with_positions
from crimelens.schemas import SOURCE_FILE


def different_crimes(street: DataFrame) -> DataFrame:
    """Distinct crime types of the base table.

    Every report with an id yields at least one base row with its own type, so
    the set equals the distinct types of those reports; no join is needed.
    """
    return filter_null_ids(street).select("crimeType").distinct()


def crimes_by_district(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Base rows per district, all months together."""
    return (
        report_weights(street, outcomes, ["districtName"], path_col)
        .groupBy("districtName")
        .agg(F.sum("rows").cast("long").alias("count"))
    )


def crimes_by_crime_type(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Base rows per crime type; null is a group."""
    return (
        report_weights(street, outcomes, ["crimeType"], path_col)
        .groupBy("crimeType")
        .agg(F.sum("rows").cast("long").alias("count"))
    )


def crimes_by_district_and_type(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Base rows per (district, crime type)."""
    return (
        report_weights(street, outcomes, ["districtName", "crimeType"], path_col)
        .groupBy("districtName", "crimeType")
        .agg(F.sum("rows").cast("long").alias("count"))
    )


def sort_by_count_desc(counts: DataFrame, key: str) -> DataFrame:
    """Number the rows of a count table: most rows first, ties by key, null last."""
    return with_positions(counts, count_desc_order(key)).withColumn("position", F.col("position").cast("int"))


def distinct_crimes_by_district(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Distinct crime ids next to the fanned-out base row count, per district."""
    return (
        report_weights(street, outcomes, ["districtName"], path_col)
        .groupBy("districtName")
        .agg(
            F.count(F.lit(1)).alias("crimes"),
            F.sum("rows").cast("long").alias("baseRows"),
        )
    )


def crime_type_share_by_district(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Each crime type's share of its district's base rows.

    The window runs over the aggregated pairs, one row per type present in the
    district, not over raw rows.
    """
    pairs = crimes_by_district_and_type(street, outcomes, path_col)
    total = F.sum("count").over(Window.partitionBy("districtName"))
    return pairs.withColumn("share", F.col("count") / total)


def top_crime_types_per_district(
    street: DataFrame, outcomes: DataFrame, k: int = 3, path_col: str = SOURCE_FILE
) -> DataFrame:
    """The k crime types with most base rows in each district."""
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    pairs = crimes_by_district_and_type(street, outcomes, path_col)
    w = Window.partitionBy("districtName").orderBy(*count_desc_order("crimeType"))
    return (
        pairs.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("districtName", "crimeType", "count", F.col("position").cast("int"))
    )


def outcome_mix_by_crime_type(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Base rows per (crime type, resolved outcome) and their share within the type."""
    pairs = (
        weighted_base(street, outcomes, path_col)
        .groupBy("crimeType", "lastOutcome")
        .agg(F.sum("rows").cast("long").alias("count"))
    )
    return pairs.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("crimeType")))


def cube_district_type_outcome(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Base rows for every subset of {district, crime type, outcome}.

    The cube runs over the base rows pre-aggregated to distinct
    (district, type, outcome) combinations, so its eightfold expansion is
    applied to a small table.
    """
    cells = (
        weighted_base(street, outcomes, path_col)
        .groupBy("districtName", "crimeType", "lastOutcome")
        .agg(F.sum("rows").alias("rows"))
    )
    return cells.cube("districtName", "crimeType", "lastOutcome").agg(
        (F.grouping("districtName") == 1).alias("allDistrict"),
        (F.grouping("crimeType") == 1).alias("allType"),
        (F.grouping("lastOutcome") == 1).alias("allOutcome"),
        F.sum("rows").cast("long").alias("count"),
    ).select("districtName", "crimeType", "lastOutcome", "allDistrict", "allType", "allOutcome", "count")


def rollup_region_district(
    street: DataFrame, outcomes: DataFrame, forces: DataFrame, path_col: str = SOURCE_FILE
) -> DataFrame:
    """Base rows by region and district, with region subtotals and a grand total.

    A district belongs to the region of the force whose slug, with '-' read as
    a space, equals the district name exactly; otherwise its region is null.
    The force table is joined to the per-district counts, not to raw rows.
    """
    from crimelens.operators.dimensions import force_names

    per_district = crimes_by_district(street, outcomes, path_col)
    regions = force_names(forces).select(F.col("slugName").alias("districtName"), "region")
    labelled = per_district.join(regions, "districtName", "left")
    rolled = labelled.rollup("region", "districtName").agg(
        F.grouping_id().alias("_g"), F.sum("count").cast("long").alias("count")
    )
    level = (
        F.when(F.col("_g") == 0, "district").when(F.col("_g") == 1, "region").otherwise("total")
    )
    return rolled.select(level.alias("level"), "region", "districtName", "count")


def district_similarity(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Cosine similarity of the crime-type mixes of every pair of districts.

    A sparse dot product: the (district, type, count) table is joined to
    itself on type. Its size is bounded by districts times types, so the pair
    step never sees raw rows; the output has one row per pair of districts.
    Every district also has a zero count of a type that all share, so that
    pairs without a common type meet too (similarity 0).
    """
    counts = crimes_by_district_and_type(street, outcomes, path_col).select(
        "districtName",
        F.struct(
            F.lit(False).alias("shared"),
            F.col("crimeType").isNull().alias("missing"),
            F.coalesce("crimeType", F.lit("")).alias("text"),
        ).alias("type"),
        F.col("count").cast("double").alias("count"),  # products of large counts exceed a long
    )
    norms = counts.groupBy("districtName").agg(F.sqrt(F.sum(F.col("count") * F.col("count"))).alias("norm"))
    shared = F.struct(F.lit(True).alias("shared"), F.lit(False).alias("missing"), F.lit("").alias("text"))
    mixes = counts.join(norms, "districtName").unionByName(norms.select("*", shared.alias("type"), F.lit(0.0).alias("count")))
    a, b = (mixes.select("type", *[F.col(c).alias(c + side) for c in ("districtName", "count", "norm")]) for side in "AB")
    return (
        a.join(b, "type")
        .where("districtNameA < districtNameB")
        .groupBy(F.col("districtNameA").alias("districtA"), F.col("districtNameB").alias("districtB"))
        .agg((F.sum(F.col("countA") * F.col("countB")) / F.first(F.col("normA") * F.col("normB"))).alias("similarity"))
    )


# Expected-result SQL (DuckDB dialect) over street_reports and crime_outcomes.

DIFFERENT_CRIMES_SQL = f"SELECT DISTINCT crimeType FROM ({BASE_TABLE_SQL})"

CRIMES_BY_DISTRICT_SQL = f"SELECT districtName, count(*) AS count FROM ({BASE_TABLE_SQL}) GROUP BY districtName"

CRIMES_BY_CRIME_TYPE_SQL = f"SELECT crimeType, count(*) AS count FROM ({BASE_TABLE_SQL}) GROUP BY crimeType"

CRIMES_BY_DISTRICT_AND_TYPE_SQL = (
    f"SELECT districtName, crimeType, count(*) AS count FROM ({BASE_TABLE_SQL}) GROUP BY districtName, crimeType"
)

SORT_BY_COUNT_DESC_SQL = f"""
SELECT crimeType, count,
       CAST(row_number() OVER (ORDER BY count DESC, crimeType ASC NULLS LAST) AS INTEGER) AS position
FROM ({CRIMES_BY_CRIME_TYPE_SQL})
"""

DISTINCT_CRIMES_BY_DISTRICT_SQL = f"""
SELECT districtName, count(DISTINCT crimeId) AS crimes, count(*) AS baseRows
FROM ({BASE_TABLE_SQL}) GROUP BY districtName
"""

CRIME_TYPE_SHARE_BY_DISTRICT_SQL = f"""
SELECT districtName, crimeType, count, count / sum(count) OVER (PARTITION BY districtName) AS share
FROM ({CRIMES_BY_DISTRICT_AND_TYPE_SQL})
"""

TOP_CRIME_TYPES_PER_DISTRICT_SQL = f"""
SELECT districtName, crimeType, count, position FROM (
  SELECT districtName, crimeType, count,
         CAST(row_number() OVER (PARTITION BY districtName
                                 ORDER BY count DESC, crimeType ASC NULLS LAST) AS INTEGER) AS position
  FROM ({CRIMES_BY_DISTRICT_AND_TYPE_SQL})
) WHERE position <= 3
"""

OUTCOME_MIX_BY_CRIME_TYPE_SQL = f"""
SELECT crimeType, lastOutcome, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY crimeType) AS share
FROM ({BASE_TABLE_SQL}) GROUP BY crimeType, lastOutcome
"""

CUBE_DISTRICT_TYPE_OUTCOME_SQL = f"""
SELECT districtName, crimeType, lastOutcome,
       grouping(districtName) = 1 AS allDistrict,
       grouping(crimeType) = 1 AS allType,
       grouping(lastOutcome) = 1 AS allOutcome,
       count(*) AS count
FROM ({BASE_TABLE_SQL})
GROUP BY CUBE (districtName, crimeType, lastOutcome)
"""

ROLLUP_REGION_DISTRICT_SQL = f"""
WITH b AS (
  SELECT b.districtName, p.region
  FROM ({BASE_TABLE_SQL}) b
  LEFT JOIN (SELECT replace(slug, '-', ' ') AS name, region FROM police_districts) p
    ON p.name = b.districtName
)
SELECT 'district' AS level, region, districtName, count(*) AS count FROM b GROUP BY region, districtName
UNION ALL
SELECT 'region', region, NULL, count(*) FROM b GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM b
"""

DISTRICT_SIMILARITY_SQL = f"""
WITH v AS ({CRIMES_BY_DISTRICT_AND_TYPE_SQL}),
n AS (SELECT districtName, sqrt(sum(count * count)) AS norm FROM v GROUP BY districtName),
d AS (
  SELECT a.districtName AS districtA, b.districtName AS districtB, sum(a.count * b.count) AS dot
  FROM v a JOIN v b ON a.crimeType IS NOT DISTINCT FROM b.crimeType
  WHERE a.districtName < b.districtName
  GROUP BY 1, 2
)
SELECT na.districtName AS districtA, nb.districtName AS districtB,
       coalesce(d.dot, 0) / (na.norm * nb.norm) AS similarity
FROM n na JOIN n nb ON na.districtName < nb.districtName
LEFT JOIN d ON d.districtA = na.districtName AND d.districtB = nb.districtName
"""
