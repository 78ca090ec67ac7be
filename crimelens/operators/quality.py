"""Input checks: row validation, duplicates, conflicting versions, naming problems.

Validation tags every row with the sorted list of rules it fails and splits
rows into accepted and quarantined sets. The other jobs profile the raw
files: exact copies, re-issued reports, type and district spelling variants,
late and cross-border rows, misplaced coordinates and missing monthly files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.functions.columns import (
    district_from_path,
    file_month,
    has_id,
    haversine_m,
    is_valid_month,
    month_number,
)
from crimelens.operators.base import DISTRICT_FROM_SOURCE_FILE_SQL, filter_null_ids
from crimelens.operators.dimensions import force_names
from crimelens.schemas import SOURCE_FILE, STREET_COLUMNS, VALID_MONTHS

# Rules that reject a street row; the coordinate rules only warn.
STREET_REJECTING_RULES = ["missing_id", "bad_month", "no_district"]
# Rules that reject an outcome row; the others only warn.
OUTCOME_REJECTING_RULES = ["missing_id", "bad_month", "orphan"]

_MONTH_LIST = ", ".join(f"'{m}'" for m in VALID_MONTHS)


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    """Sorted names of the rules whose condition holds; nulls count as false."""
    tagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(rules)]
    return F.filter(F.array(*tagged), lambda x: x.isNotNull())


def _accepted(reasons: Column, rejecting: list[str]) -> Column:
    return ~F.arrays_overlap(reasons, F.array(*[F.lit(r) for r in rejecting]))


def validate_street_rows(street: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Every street row with the rules it fails and whether it is accepted."""
    reasons = _reasons(
        [
            ("missing_id", ~has_id("crimeId")),
            ("bad_month", ~is_valid_month("month") | F.col("month").isNull()),
            ("no_district", district_from_path(path_col) == F.lit("")),
            ("missing_coordinates", F.col("latitude").isNull() | F.col("longitude").isNull()),
            ("zero_coordinates", (F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)),
        ]
    )
    return street.select(
        "crimeId", "month", F.col(path_col).alias("sourceFile"), "latitude", "longitude", reasons.alias("reasons")
    ).withColumn("accepted", _accepted(F.col("reasons"), STREET_REJECTING_RULES))


def validate_outcome_rows(outcomes: DataFrame, street: DataFrame) -> DataFrame:
    """Every outcome row with the rules it fails and whether it is accepted.

    The street side is reduced to one row per id (its earliest valid month)
    before the join, so the join never multiplies outcome rows. Outcomes
    without an id match nothing; the second join key spreads them over all tasks.
    """
    first_month = (
        filter_null_ids(street)
        .groupBy("crimeId")
        .agg(F.min(F.when(is_valid_month("month"), F.col("month"))).alias("_first"))
        .select("crimeId", "_first", F.lit(True).alias("_known"), F.lit(0).alias("_spread"))
    )
    spread = F.when(has_id("crimeId"), F.lit(0)).otherwise(F.hash("sourceFile", "month", "location", "outcomeType", "longitude"))
    joined = outcomes.withColumn("_spread", spread).join(first_month, ["crimeId", "_spread"], "left")
    valid = is_valid_month("month") & F.col("month").isNotNull()
    reasons = _reasons(
        [
            ("missing_id", ~has_id("crimeId")),
            ("bad_month", ~valid),
            ("orphan", has_id("crimeId") & F.col("_known").isNull()),
            ("missing_outcome_type", F.col("outcomeType").isNull()),
            ("before_report", valid & (F.col("month") < F.col("_first"))),
        ]
    )
    return joined.select(
        "crimeId", "month", "outcomeType", "sourceFile", reasons.alias("reasons")
    ).withColumn("accepted", _accepted(F.col("reasons"), OUTCOME_REJECTING_RULES))


def exact_duplicate_rows(street: DataFrame) -> DataFrame:
    """Distinct street rows that occur more than once, with their number of copies."""
    cols = STREET_COLUMNS + [SOURCE_FILE]
    return street.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def conflicting_crime_reports(street: DataFrame) -> DataFrame:
    """Crime ids with at least two distinct street rows, and how they differ."""
    cols = STREET_COLUMNS + [SOURCE_FILE]
    versions = filter_null_ids(street).select(*cols).distinct()
    facts = F.struct("month", "crimeType", "latitude", "longitude", "location", "LSOAcode")
    return (
        versions.groupBy("crimeId")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct(SOURCE_FILE).alias("files"),
            F.countDistinct(F.struct("lastOutcomeCategory")).alias("statuses"),
            (F.countDistinct(facts) > 1).alias("factsDiffer"),
        )
        .where(F.col("versions") >= 2)
    )


def latest_report_per_crime(street: DataFrame) -> DataFrame:
    """One street row per crime id: the one from the latest file month.

    Among rows of that month, the greatest lastOutcomeCategory wins (null
    lowest). A max over a struct is an ordinary aggregate with map-side
    combining, so an id with many rows costs one row per task.
    """
    best = F.max(
        F.struct(
            file_month(SOURCE_FILE).alias("fileMonth"),
            F.col("lastOutcomeCategory"),
            F.col("month"),
            F.col("crimeType"),
            F.col(SOURCE_FILE).alias("sourceFile"),
        )
    ).alias("r")
    return (
        filter_null_ids(street)
        .groupBy("crimeId")
        .agg(best)
        .select("crimeId", "r.fileMonth", "r.month", "r.crimeType", "r.lastOutcomeCategory", "r.sourceFile")
    )


def canonical_text(c: Column) -> Column:
    """Lower-cased text with white space removed at both ends, non-breaking and other Unicode spaces included."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def crime_type_variants(street: DataFrame) -> DataFrame:
    """Crime-type texts with their canonical form and number of variants of that form."""
    per_text = (
        street.where(F.col("crimeType").isNotNull())
        .groupBy("crimeType")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_text(F.col("crimeType")))
    )
    variants = per_text.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants"))
    return per_text.join(variants, "canonical").select("crimeType", "canonical", "rows", "variants")


def district_name_variants(street: DataFrame, forces: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """District names derived from file names, checked against the known forces."""
    per_file = street.groupBy(F.col(path_col).alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
    per_name = per_file.groupBy(district_from_path("_file").alias("districtName")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_rows").cast("long").alias("rows")
    )
    names = force_names(forces)
    exact = names.select(F.col("slugName").alias("districtName")).distinct().withColumn("knownExact", F.lit(True))
    folded = names.select(F.lower("slugName").alias("_lower")).distinct().withColumn("knownIgnoringCase", F.lit(True))
    return (
        per_name.join(exact, "districtName", "left")
        .join(folded, F.lower(F.col("districtName")) == F.col("_lower"), "left")
        .select(
            "districtName",
            "files",
            "rows",
            F.coalesce(F.col("knownExact"), F.lit(False)).alias("knownExact"),
            F.coalesce(F.col("knownIgnoringCase"), F.lit(False)).alias("knownIgnoringCase"),
        )
    )


def late_filed_reports(street: DataFrame) -> DataFrame:
    """Rows whose month lies before the month of the file they arrived in, by lag."""
    fm = file_month(SOURCE_FILE)
    return (
        street.select(fm.alias("fileMonth"), "month")
        .where(is_valid_month("month") & is_valid_month("fileMonth") & (F.col("month") < F.col("fileMonth")))
        .groupBy("fileMonth", (month_number("fileMonth") - month_number("month")).cast("int").alias("lag"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def cross_border_reports(street: DataFrame) -> DataFrame:
    """Rows reported by one force for a place in another force's area, per pair of forces."""
    return (
        street.where(
            F.col("reportedBy").isNotNull()
            & F.col("fallsWithin").isNotNull()
            & (F.col("reportedBy") != F.col("fallsWithin"))
        )
        .groupBy("reportedBy", "fallsWithin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.when(has_id("crimeId"), F.col("crimeId"))).alias("crimes"),
        )
    )


def reports_far_from_force_centre(street: DataFrame, forces: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Rows placed more than ``max_km`` from the centre of the force that filed them."""
    centres = force_names(forces).select(
        F.col("forceName").alias("reportedBy"), "centerLatitude", "centerLongitude"
    )
    dist = haversine_m("latitude", "longitude", "centerLatitude", "centerLongitude") / 1000.0
    return (
        street.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .join(centres, "reportedBy")
        .select("crimeId", "sourceFile", "latitude", "longitude", dist.alias("distanceKm"))
        .where(F.col("distanceKm") > max_km)
    )


def missing_monthly_files(street: DataFrame, forces: DataFrame) -> DataFrame:
    """(slug, month) pairs whose expected street file never arrived.

    The expected names come from the force table exploded over the constant
    month list; the anti join runs against the distinct file names.
    """
    months = F.array(*[F.lit(m) for m in VALID_MONTHS])
    expected = force_names(forces).select("slug", F.explode(months).alias("month")).withColumn(
        "_file", F.concat(F.col("month"), F.lit("/"), F.col("month"), F.lit("-"), F.col("slug"), F.lit("-street.csv"))
    )
    arrived = street.select(F.col(SOURCE_FILE).alias("_file")).distinct()
    return expected.join(arrived, "_file", "left_anti").select("slug", "month")


# Expected-result SQL (DuckDB dialect) over street_reports, crime_outcomes and police_districts.

VALIDATE_STREET_ROWS_SQL = f"""
WITH r AS (
  SELECT crimeId, month, sourceFile, latitude, longitude,
         list_filter([
           CASE WHEN month IS NULL OR month NOT IN ({_MONTH_LIST}) THEN 'bad_month' END,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates' END,
           CASE WHEN crimeId IS NULL OR crimeId = '' THEN 'missing_id' END,
           CASE WHEN {DISTRICT_FROM_SOURCE_FILE_SQL} = '' THEN 'no_district' END,
           CASE WHEN latitude = 0.0 AND longitude = 0.0 THEN 'zero_coordinates' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM street_reports
)
SELECT *, NOT list_has_any(reasons, ['missing_id', 'bad_month', 'no_district']) AS accepted FROM r
"""

VALIDATE_OUTCOME_ROWS_SQL = f"""
WITH f AS (
  SELECT crimeId, min(month) FILTER (WHERE month IN ({_MONTH_LIST})) AS firstMonth
  FROM street_reports WHERE crimeId IS NOT NULL AND crimeId <> '' GROUP BY crimeId
),
r AS (
  SELECT o.crimeId, o.month, o.outcomeType, o.sourceFile,
         list_filter([
           CASE WHEN o.month IS NULL OR o.month NOT IN ({_MONTH_LIST}) THEN 'bad_month' END,
           CASE WHEN o.month IS NOT NULL AND o.month IN ({_MONTH_LIST}) AND o.month < f.firstMonth
                THEN 'before_report' END,
           CASE WHEN o.crimeId IS NULL OR o.crimeId = '' THEN 'missing_id' END,
           CASE WHEN o.outcomeType IS NULL THEN 'missing_outcome_type' END,
           CASE WHEN o.crimeId <> '' AND f.crimeId IS NULL THEN 'orphan' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM crime_outcomes o LEFT JOIN f ON f.crimeId = o.crimeId
)
SELECT *, NOT list_has_any(reasons, ['missing_id', 'bad_month', 'orphan']) AS accepted FROM r
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM street_reports GROUP BY ALL HAVING count(*) > 1
"""

CONFLICTING_CRIME_REPORTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM street_reports WHERE crimeId IS NOT NULL AND crimeId <> '')
SELECT crimeId, count(*) AS versions, count(DISTINCT sourceFile) AS files,
       count(DISTINCT lastOutcomeCategory) + max(CASE WHEN lastOutcomeCategory IS NULL THEN 1 ELSE 0 END) AS statuses,
       count(DISTINCT (month, crimeType, latitude, longitude, location, LSOAcode)) > 1 AS factsDiffer
FROM v GROUP BY crimeId HAVING count(*) >= 2
"""

CRIME_TYPE_VARIANTS_SQL = r"""
WITH t AS (
  SELECT crimeType, lower(regexp_replace(crimeType, '^\s+|\s+$', '', 'g')) AS canonical, count(*) AS rows
  FROM street_reports WHERE crimeType IS NOT NULL GROUP BY crimeType
)
SELECT crimeType, canonical, rows, count(*) OVER (PARTITION BY canonical) AS variants FROM t
"""

DISTRICT_NAME_VARIANTS_SQL = f"""
WITH d AS (
  SELECT {DISTRICT_FROM_SOURCE_FILE_SQL} AS districtName, count(DISTINCT sourceFile) AS files, count(*) AS rows
  FROM street_reports GROUP BY 1
),
k AS (SELECT replace(slug, '-', ' ') AS name FROM police_districts)
SELECT districtName, files, rows,
       districtName IN (SELECT name FROM k) AS knownExact,
       lower(districtName) IN (SELECT lower(name) FROM k) AS knownIgnoringCase
FROM d
"""

LATE_FILED_REPORTS_SQL = f"""
WITH r AS (SELECT split_part(sourceFile, '/', 1) AS fileMonth, month FROM street_reports)
SELECT fileMonth,
       CAST((CAST(substr(fileMonth, 1, 4) AS INTEGER) * 12 + CAST(substr(fileMonth, 6, 2) AS INTEGER))
          - (CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER)) AS INTEGER) AS lag,
       count(*) AS rows
FROM r
WHERE month IN ({_MONTH_LIST}) AND fileMonth IN ({_MONTH_LIST}) AND month < fileMonth
GROUP BY 1, 2
"""

CROSS_BORDER_REPORTS_SQL = """
SELECT reportedBy, fallsWithin, count(*) AS rows, count(DISTINCT crimeId) FILTER (WHERE crimeId <> '') AS crimes
FROM street_reports
WHERE reportedBy IS NOT NULL AND fallsWithin IS NOT NULL AND reportedBy <> fallsWithin
GROUP BY 1, 2
"""

REPORTS_FAR_FROM_FORCE_CENTRE_SQL = """
WITH d AS (
  SELECT s.crimeId, s.sourceFile, s.latitude, s.longitude,
         2 * 6371008.8 * asin(sqrt(least(1, greatest(0,
           pow(sin((radians(p.centerLatitude) - radians(s.latitude)) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(p.centerLatitude))
             * pow(sin((radians(p.centerLongitude) - radians(s.longitude)) / 2), 2))))) / 1000 AS distanceKm
  FROM street_reports s JOIN police_districts p ON p.forceName = s.reportedBy
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
)
SELECT * FROM d WHERE distanceKm > 100
"""

MISSING_MONTHLY_FILES_SQL = f"""
SELECT p.slug, m.month
FROM police_districts p, (SELECT unnest([{_MONTH_LIST}]) AS month) m
WHERE m.month || '/' || m.month || '-' || p.slug || '-street.csv' NOT IN (SELECT sourceFile FROM street_reports)
"""

LATEST_REPORT_PER_CRIME_SQL = """
WITH r AS (
  SELECT crimeId, split_part(sourceFile, '/', 1) AS fileMonth, lastOutcomeCategory,
         row_number() OVER (PARTITION BY crimeId ORDER BY split_part(sourceFile, '/', 1) DESC,
                                                   lastOutcomeCategory DESC NULLS LAST) AS rn
  FROM street_reports WHERE crimeId IS NOT NULL AND crimeId <> ''
)
SELECT crimeId, fileMonth, lastOutcomeCategory FROM r WHERE rn = 1
"""
