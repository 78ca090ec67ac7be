"""Jobs relating reports to outcome records: matches, orphans, lags and fan-out.

Existence checks use semi and anti joins against the ids of the other table.
These are reduced to one row per id and month first, so an id that holds a
large share of a table costs few rows. Grouping them by the id alone would keep
Spark from splitting a join partition that a hot id has made large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.columns import district_from_path, has_id, is_valid_month, month_number
from crimelens.operators.base import DISTRICT_FROM_SOURCE_FILE_SQL, filter_null_ids, outcome_totals
from crimelens.schemas import SOURCE_FILE

_VALID = "month IN ('2018-07','2018-08','2018-09','2018-10','2018-11','2018-12','2019-01','2019-02'," \
    "'2019-03','2019-04','2019-05','2019-06','2019-07','2019-08','2019-09')"


def _ids(df: DataFrame) -> DataFrame:
    return filter_null_ids(df).select("crimeId").distinct()


def _known_ids(df: DataFrame) -> DataFrame:
    """The ids of a table for semi and anti joins; an id comes once for each of its months."""
    return filter_null_ids(df).select("crimeId", "month").distinct().select("crimeId")


def reports_without_outcomes(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Street rows with an id that no outcome row carries; all columns, repeats kept."""
    return filter_null_ids(street).join(_known_ids(outcomes), "crimeId", "left_anti")


def orphan_outcomes(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcome rows with an id that no street row carries: the rows the base table loses."""
    return filter_null_ids(outcomes).join(_known_ids(street), "crimeId", "left_anti")


def crime_fanout_profile(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per crime id: report rows, outcome rows, and the base rows they yield."""
    reports = filter_null_ids(street).groupBy("crimeId").agg(F.count(F.lit(1)).alias("reports"))
    return reports.join(outcome_totals(outcomes), "crimeId", "left").select(
        "crimeId",
        "reports",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("outcomes"),
        (F.col("reports") * F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1))).cast("long").alias("baseRows"),
    )


def resolution_rate_by_district(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Share of each district's distinct crimes that have at least one outcome row."""
    crimes = (
        filter_null_ids(street)
        .select(district_from_path(path_col).alias("districtName"), "crimeId")
        .distinct()
    )
    matched = _ids(outcomes).withColumn("_m", F.lit(1))
    return (
        crimes.join(matched, "crimeId", "left")
        .groupBy("districtName")
        .agg(F.count(F.lit(1)).alias("crimes"), F.count("_m").alias("withOutcome"))
        .withColumn("rate", F.col("withOutcome") / F.col("crimes"))
    )


def outcomes_by_force_month(outcomes: DataFrame) -> DataFrame:
    """Outcome rows, distinct crimes and missing outcome texts per filing force and month."""
    return outcomes.groupBy("reportedBy", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(has_id("crimeId"), F.col("crimeId"))).alias("crimes"),
        F.count(F.when(F.col("outcomeType").isNull(), F.lit(1))).alias("missingType"),
    )


def latest_outcome_per_crime(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per reported crime with outcomes: the latest outcome month and the outcomes of that month."""
    considered = (
        filter_null_ids(outcomes)
        .where(is_valid_month("month"))
        .join(_known_ids(street), "crimeId", "left_semi")
    )
    return latest_outcome_state(considered)


def latest_outcome_state(outcome_rows: DataFrame) -> DataFrame:
    """(crimeId, latestMonth, latestOutcomes, outcomeRows) over the given outcome rows.

    Two aggregations with map-side combining: first per (id, month) the row
    count and the set of outcome texts, then per id the greatest month. Sets
    are bounded by the number of distinct outcome texts.
    """
    per_month = outcome_rows.groupBy("crimeId", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("outcomeType").alias("types"),
    )
    return per_month.groupBy("crimeId").agg(
        F.max("month").alias("latestMonth"),
        F.max_by(F.array_sort("types"), "month").alias("latestOutcomes"),
        F.sum("rows").cast("long").alias("outcomeRows"),
    )


def outcome_lag_by_crime_type(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Months from a crime's first report to its first outcome, per crime type.

    An id counts under each distinct type text of its street rows.
    """
    valid_street = filter_null_ids(street).where(is_valid_month("month"))
    first_report = valid_street.groupBy("crimeId").agg(F.min("month").alias("reportMonth"))
    first_outcome = (
        filter_null_ids(outcomes)
        .where(is_valid_month("month"))
        .groupBy("crimeId")
        .agg(F.min("month").alias("firstOutcome"))
    )
    lags = first_report.join(first_outcome, "crimeId").select(
        "crimeId", (month_number("firstOutcome") - month_number("reportMonth")).alias("lag")
    )
    types = valid_street.select("crimeId", "crimeType").distinct()
    return (
        types.join(lags, "crimeId")
        .groupBy("crimeType")
        .agg(
            F.count(F.lit(1)).alias("crimes"),
            F.avg("lag").alias("avgLag"),
            F.max("lag").cast("int").alias("maxLag"),
        )
    )


def outcome_lag_by_district(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Months from a crime's first report to its first outcome, per district.

    The district view of ``outcome_lag_by_crime_type``: an id counts under
    every district its valid-month street rows come from.
    """
    valid_street = filter_null_ids(street).where(is_valid_month("month"))
    first_report = valid_street.groupBy("crimeId").agg(F.min("month").alias("reportMonth"))
    first_outcome = (
        filter_null_ids(outcomes)
        .where(is_valid_month("month"))
        .groupBy("crimeId")
        .agg(F.min("month").alias("firstOutcome"))
    )
    lags = first_report.join(first_outcome, "crimeId").select(
        "crimeId", (month_number("firstOutcome") - month_number("reportMonth")).alias("lag")
    )
    districts = valid_street.select("crimeId", district_from_path(path_col).alias("districtName")).distinct()
    return (
        districts.join(lags, "crimeId")
        .groupBy("districtName")
        .agg(
            F.count(F.lit(1)).alias("crimes"),
            F.avg("lag").alias("avgLag"),
            F.max("lag").cast("int").alias("maxLag"),
            F.avg((F.col("lag") <= 1).cast("double")).alias("withinOneMonth"),
        )
    )


# Expected-result SQL (DuckDB dialect) over street_reports and crime_outcomes.

REPORTS_WITHOUT_OUTCOMES_SQL = """
SELECT * FROM street_reports s
WHERE crimeId IS NOT NULL AND crimeId <> ''
  AND NOT EXISTS (SELECT 1 FROM crime_outcomes o WHERE o.crimeId = s.crimeId)
"""

ORPHAN_OUTCOMES_SQL = """
SELECT * FROM crime_outcomes o
WHERE crimeId IS NOT NULL AND crimeId <> ''
  AND NOT EXISTS (SELECT 1 FROM street_reports s WHERE s.crimeId = o.crimeId)
"""

CRIME_FANOUT_PROFILE_SQL = """
WITH r AS (SELECT crimeId, count(*) AS reports FROM street_reports
           WHERE crimeId IS NOT NULL AND crimeId <> '' GROUP BY crimeId),
o AS (SELECT crimeId, count(*) AS n FROM crime_outcomes GROUP BY crimeId)
SELECT r.crimeId, r.reports, coalesce(o.n, 0) AS outcomes, r.reports * greatest(coalesce(o.n, 0), 1) AS baseRows
FROM r LEFT JOIN o USING (crimeId)
"""

RESOLUTION_RATE_BY_DISTRICT_SQL = f"""
WITH c AS (
  SELECT DISTINCT {DISTRICT_FROM_SOURCE_FILE_SQL} AS districtName, crimeId
  FROM street_reports WHERE crimeId IS NOT NULL AND crimeId <> ''
)
SELECT districtName, count(*) AS crimes,
       count(*) FILTER (WHERE crimeId IN (SELECT crimeId FROM crime_outcomes)) AS withOutcome,
       count(*) FILTER (WHERE crimeId IN (SELECT crimeId FROM crime_outcomes)) / count(*) AS rate
FROM c GROUP BY districtName
"""

OUTCOMES_BY_FORCE_MONTH_SQL = """
SELECT reportedBy, month, count(*) AS rows,
       count(DISTINCT crimeId) FILTER (WHERE crimeId <> '') AS crimes,
       count(*) FILTER (WHERE outcomeType IS NULL) AS missingType
FROM crime_outcomes GROUP BY reportedBy, month
"""

LATEST_OUTCOME_PER_CRIME_SQL = f"""
WITH o AS (
  SELECT * FROM crime_outcomes
  WHERE crimeId IS NOT NULL AND crimeId <> '' AND {_VALID}
    AND crimeId IN (SELECT crimeId FROM street_reports)
),
l AS (SELECT crimeId, max(month) AS latestMonth, count(*) AS outcomeRows FROM o GROUP BY crimeId)
SELECT l.crimeId, l.latestMonth,
       coalesce((SELECT list_sort(list(DISTINCT o.outcomeType) FILTER (WHERE o.outcomeType IS NOT NULL))
                 FROM o WHERE o.crimeId = l.crimeId AND o.month = l.latestMonth), []) AS latestOutcomes,
       l.outcomeRows
FROM l
"""

OUTCOME_LAG_BY_CRIME_TYPE_SQL = f"""
WITH s AS (SELECT * FROM street_reports WHERE crimeId IS NOT NULL AND crimeId <> '' AND {_VALID}),
o AS (SELECT crimeId, min(month) AS firstOutcome FROM crime_outcomes
      WHERE crimeId IS NOT NULL AND crimeId <> '' AND {_VALID} GROUP BY crimeId),
r AS (SELECT crimeId, min(month) AS reportMonth FROM s GROUP BY crimeId),
l AS (
  SELECT r.crimeId,
         (CAST(substr(firstOutcome, 1, 4) AS INTEGER) * 12 + CAST(substr(firstOutcome, 6, 2) AS INTEGER))
       - (CAST(substr(reportMonth, 1, 4) AS INTEGER) * 12 + CAST(substr(reportMonth, 6, 2) AS INTEGER)) AS lag
  FROM r JOIN o USING (crimeId)
),
t AS (SELECT DISTINCT crimeId, crimeType FROM s)
SELECT t.crimeType, count(*) AS crimes, avg(lag) AS avgLag, CAST(max(lag) AS INTEGER) AS maxLag
FROM t JOIN l USING (crimeId) GROUP BY t.crimeType
"""

OUTCOME_LAG_BY_DISTRICT_SQL = f"""
WITH s AS (SELECT * FROM street_reports WHERE crimeId IS NOT NULL AND crimeId <> '' AND {_VALID}),
o AS (SELECT crimeId, min(month) AS firstOutcome FROM crime_outcomes
      WHERE crimeId IS NOT NULL AND crimeId <> '' AND {_VALID} GROUP BY crimeId),
r AS (SELECT crimeId, min(month) AS reportMonth FROM s GROUP BY crimeId),
l AS (
  SELECT r.crimeId,
         (CAST(substr(firstOutcome, 1, 4) AS INTEGER) * 12 + CAST(substr(firstOutcome, 6, 2) AS INTEGER))
       - (CAST(substr(reportMonth, 1, 4) AS INTEGER) * 12 + CAST(substr(reportMonth, 6, 2) AS INTEGER)) AS lag
  FROM r JOIN o USING (crimeId)
),
d AS (SELECT DISTINCT crimeId, {DISTRICT_FROM_SOURCE_FILE_SQL} AS districtName FROM s)
SELECT d.districtName, count(*) AS crimes, avg(lag) AS avgLag, CAST(max(lag) AS INTEGER) AS maxLag,
       avg(CASE WHEN lag <= 1 THEN 1.0 ELSE 0.0 END) AS withinOneMonth
FROM d JOIN l USING (crimeId) GROUP BY d.districtName
"""
