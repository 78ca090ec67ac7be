"""The course of single crimes: their documents, stages, statuses and open cases.

A crime is a distinct crime id of the street reports. Outcomes belong to the
crime of exactly their id. Everything is first reduced to a few rows for each
crime and month with partial aggregation, so ids with many reports or outcomes
shuffle little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimelens.functions.columns import district_from_path, file_month, is_valid_month, month_number
from crimelens.operators.base import DISTRICT_FROM_SOURCE_FILE_SQL, filter_null_ids
from crimelens.schemas import SOURCE_FILE, VALID_MONTHS

_REPORT_FIELDS = ["month", "reportedBy", "location", "crimeType", "lastOutcomeCategory"]
_OUTCOME_FIELDS = ["month", "reportedBy", "outcomeType"]


def _gathered(rows: DataFrame, fields: list[str | Column], name: str) -> DataFrame:
    """All rows of a crime in one list, ascending by ``fields`` in turn, null first."""
    return filter_null_ids(rows).groupBy("crimeId").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def crime_case_documents(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each crime's whole history: lists of all its reports and all its outcomes in time order."""
    reports = _gathered(street, [file_month(SOURCE_FILE).alias("fileMonth"), *_REPORT_FIELDS], "reports")
    results = _gathered(outcomes, _OUTCOME_FIELDS, "outcomes")
    none = F.array().cast(results.schema["outcomes"].dataType)
    return reports.join(results, "crimeId", "left").select("crimeId", "reports", F.coalesce("outcomes", none).alias("outcomes"))


def _first_months(rows: DataFrame, name: str) -> DataFrame:
    """``crimeId`` and the number of the earliest month of its rows; other months do not count."""
    return rows.groupBy("crimeId").agg(F.min(month_number("month")).alias(name))


def _dated(rows: DataFrame) -> DataFrame:
    return filter_null_ids(rows).where(is_valid_month("month"))


def case_backlog_by_month(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Crimes opened, resolved and still open at the end of each month, per district.

    A crime opens in the month of its first report and is resolved by its
    first outcome. It counts in every district that reported it. Every
    district has a row for each of the published months.
    """
    reports = _dated(street)
    cases = _first_months(reports, "opened").join(_first_months(_dated(outcomes), "answered"), "crimeId", "left")
    # An outcome dated before the report resolves the case as it opens.
    cases = cases.withColumn("resolved", F.when(F.col("answered").isNotNull(), F.greatest("opened", "answered")))
    places = reports.select("crimeId", district_from_path(SOURCE_FILE).alias("districtName")).distinct()
    return _running_stock(places.join(cases, "crimeId"))


def _running_stock(cases: DataFrame) -> DataFrame:
    event = F.explode(
        F.array(
            F.struct(F.col("opened").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("resolved")),
            F.struct(F.col("resolved").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("resolved")),
        )
    )
    events = cases.select("districtName", event.alias("e")).where("e.at is not null").groupBy("districtName", "e.at").agg(
        F.sum("e.opened").alias("opened"), F.sum("e.resolved").alias("resolved")
    )
    months = F.explode(F.array(*[F.lit(m) for m in VALID_MONTHS])).alias("month")
    grid = events.select("districtName").distinct().select("districtName", months).withColumn("at", month_number("month"))
    so_far = Window.partitionBy("districtName").orderBy("month")
    return (
        grid.join(events, ["districtName", "at"], "left")
        .fillna(0, ["opened", "resolved"])
        .select("districtName", "month", "opened", "resolved", F.sum(F.col("opened") - F.col("resolved")).over(so_far).alias("backlog"))
    )


def time_to_outcome_curve(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The chance of an outcome within so many months of the report, per crime type.

    A product-limit estimate: each crime counts as long as it has been
    watched, up to the last published month, so that recent crimes whose
    outcome may still come do not lower the curve.
    """
    reports = _dated(street)
    opened, answered = _first_months(reports, "opened"), _first_months(_dated(outcomes), "answered")
    watched = month_number(F.lit(VALID_MONTHS[-1])) - F.col("opened")
    delay = F.when(F.col("answered").isNotNull(), F.greatest(F.col("answered") - F.col("opened"), F.lit(0)))
    crimes = opened.join(answered, "crimeId", "left").select(
        "crimeId", F.coalesce(delay, watched).alias("last"), delay.isNotNull().cast("long").alias("resolved")
    )
    types = reports.select("crimeId", "crimeType").distinct()
    ended = types.join(crimes, "crimeId").groupBy("crimeType", "last").agg(
        F.count(F.lit(1)).alias("crimes"), F.sum("resolved").alias("resolved")
    )
    months = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("months")
    risks = ended.select("crimeType", "last", "crimes", "resolved", months).groupBy("crimeType", "months").agg(
        F.sum("crimes").alias("atRisk"), F.sum(F.when(F.col("months") == F.col("last"), F.col("resolved")).otherwise(0)).alias("resolved")
    )
    so_far = Window.partitionBy("crimeType").orderBy("months")
    open_share = F.product(1 - F.col("resolved") / F.col("atRisk")).over(so_far)
    return risks.select("crimeType", F.col("months").cast("int").alias("months"), "atRisk", "resolved", (1 - open_share).alias("share"))


def _crimes(street: DataFrame) -> DataFrame:
    return filter_null_ids(street).select("crimeId").distinct()


def outcome_transitions(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How many crimes step from one outcome to the next, and what share of those that were there.

    The outcomes of one month are one stage. ``fromOutcome`` is null for the
    report itself, ``toOutcome`` where a case stops.
    """
    told = _dated(outcomes).where("outcomeType is not null")
    stages = told.groupBy("crimeId", "month").agg(F.collect_set("outcomeType").alias("now"))
    in_time = Window.partitionBy("crimeId").orderBy("month")
    nothing = F.array(F.lit(None).cast("string"))
    stages = stages.select(
        "crimeId", "now", F.coalesce(F.lead("now").over(in_time), nothing).alias("next"), (F.row_number().over(in_time) == 1).alias("first")
    )
    onward = stages.select("crimeId", F.explode("now").alias("fromOutcome"), "next").select(
        "crimeId", "fromOutcome", F.explode("next").alias("toOutcome")
    )
    reports = _crimes(street)
    start = reports.join(stages.where("first"), "crimeId", "left").select(
        "crimeId", F.lit(None).cast("string").alias("fromOutcome"), F.explode(F.coalesce("now", nothing)).alias("toOutcome")
    )
    steps = onward.join(reports, "crimeId", "left_semi").union(start).distinct()
    counts = steps.groupBy("fromOutcome", "toOutcome").agg(F.count(F.lit(1)).alias("crimes"))
    there = steps.select("crimeId", "fromOutcome").distinct().groupBy(F.col("fromOutcome").alias("_from")).agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(there, F.col("fromOutcome").eqNullSafe(F.col("_from"))).select(
        "fromOutcome", "toOutcome", "crimes", (F.col("crimes") / F.col("_all")).alias("share")
    )


def crime_status_history(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every set of statuses a crime has had, with the file months from and to which it held.

    A month's files tell a crime's outcomes; without any, its reports' own
    statuses; without these, nothing new. ``validTo`` is null for the set that
    still holds.
    """
    published = file_month(SOURCE_FILE).alias("fileMonth")
    none = F.lit(None).cast("string")
    told = filter_null_ids(outcomes).where("outcomeType is not null").select("crimeId", published, F.col("outcomeType").alias("outcome"), none.alias("status"))
    own = filter_null_ids(street).where("lastOutcomeCategory is not null").select(
        "crimeId", published, none.alias("outcome"), F.col("lastOutcomeCategory").alias("status")
    )
    news = told.join(_crimes(street), "crimeId", "left_semi").union(own).groupBy("crimeId", "fileMonth").agg(
        F.sort_array(F.collect_set("outcome")).alias("outcomes"), F.sort_array(F.collect_set("status")).alias("own")
    )
    news = news.select("crimeId", "fileMonth", F.when(F.size("outcomes") > 0, F.col("outcomes")).otherwise(F.col("own")).alias("statuses"))
    in_time = Window.partitionBy("crimeId").orderBy("fileMonth")
    changes = news.withColumn("_before", F.lag("statuses").over(in_time)).where(~F.col("statuses").eqNullSafe(F.col("_before")))
    return changes.select("crimeId", F.col("fileMonth").alias("validFrom"), F.lead("fileMonth").over(in_time).alias("validTo"), "statuses")


# Expected-result SQL (DuckDB dialect) over street_reports and crime_outcomes.

_MONTHS = ", ".join(f"'{m}'" for m in VALID_MONTHS)
_HAS_ID = "crimeId IS NOT NULL AND crimeId <> ''"


def _number_sql(month: str) -> str:
    return f"(CAST(substr({month}, 1, 4) AS INTEGER) * 12 + CAST(substr({month}, 6, 2) AS INTEGER))"


CRIME_CASE_DOCUMENTS_SQL = f"""
WITH r AS (
  SELECT crimeId, list(struct_pack(fileMonth := split_part(sourceFile, '/', 1), month := month, reportedBy := reportedBy,
                                   location := location, crimeType := crimeType, lastOutcomeCategory := lastOutcomeCategory)
    ORDER BY split_part(sourceFile, '/', 1) NULLS FIRST, month NULLS FIRST, reportedBy NULLS FIRST, location NULLS FIRST,
             crimeType NULLS FIRST, lastOutcomeCategory NULLS FIRST) AS reports
  FROM street_reports WHERE {_HAS_ID} GROUP BY crimeId),
o AS (
  SELECT crimeId, list(struct_pack(month := month, reportedBy := reportedBy, outcomeType := outcomeType)
    ORDER BY month NULLS FIRST, reportedBy NULLS FIRST, outcomeType NULLS FIRST) AS outcomes
  FROM crime_outcomes WHERE {_HAS_ID} GROUP BY crimeId)
SELECT r.crimeId, reports, coalesce(outcomes, []) AS outcomes FROM r LEFT JOIN o USING (crimeId)
"""

_CASES_SQL = f"""
WITH s AS (SELECT *, {DISTRICT_FROM_SOURCE_FILE_SQL} AS districtName FROM street_reports WHERE {_HAS_ID} AND month IN ({_MONTHS})),
o AS (SELECT crimeId, min(month) AS answered FROM crime_outcomes WHERE {_HAS_ID} AND month IN ({_MONTHS}) GROUP BY crimeId),
c AS (SELECT crimeId, min(month) AS opened, CASE WHEN any_value(answered) IS NOT NULL THEN greatest(min(month), any_value(answered)) END AS resolved
      FROM s LEFT JOIN o USING (crimeId) GROUP BY crimeId)
"""

CASE_BACKLOG_BY_MONTH_SQL = f"""
{_CASES_SQL},
d AS (SELECT DISTINCT crimeId, districtName FROM s),
m AS (SELECT unnest([{_MONTHS}]) AS month)
SELECT districtName, m.month, count(*) FILTER (opened = m.month) AS opened, count(*) FILTER (resolved = m.month) AS resolved,
       count(*) FILTER (opened <= m.month AND (resolved IS NULL OR resolved > m.month)) AS backlog
FROM d JOIN c USING (crimeId) CROSS JOIN m GROUP BY districtName, m.month
"""

TIME_TO_OUTCOME_CURVE_SQL = f"""
{_CASES_SQL},
t AS (SELECT DISTINCT crimeId, crimeType FROM s),
f AS (SELECT crimeType, {_number_sql("resolved")} - {_number_sql("opened")} AS delay,
             {_number_sql(f"'{VALID_MONTHS[-1]}'")} - {_number_sql("opened")} AS watched
      FROM t JOIN c USING (crimeId)),
n AS (SELECT crimeType, m.months, count(*) AS atRisk, count(*) FILTER (delay = m.months) AS resolved
      FROM f CROSS JOIN (SELECT unnest(range(0, 15)) AS months) m
      WHERE watched >= m.months AND (delay IS NULL OR delay >= m.months) GROUP BY crimeType, m.months)
SELECT crimeType, CAST(months AS INTEGER) AS months, atRisk, resolved,
       1 - product(1 - resolved / atRisk) OVER (PARTITION BY crimeType ORDER BY months) AS share
FROM n
"""

OUTCOME_TRANSITIONS_SQL = f"""
WITH c AS (SELECT DISTINCT crimeId FROM street_reports WHERE {_HAS_ID}),
o AS (SELECT DISTINCT crimeId, month, outcomeType FROM crime_outcomes JOIN c USING (crimeId)
      WHERE outcomeType IS NOT NULL AND month IN ({_MONTHS})),
g AS (SELECT *, dense_rank() OVER (PARTITION BY crimeId ORDER BY month) AS stage FROM o),
p AS (
  SELECT DISTINCT g.crimeId, g.outcomeType AS f, n.outcomeType AS t FROM g LEFT JOIN g n ON n.crimeId = g.crimeId AND n.stage = g.stage + 1
  UNION SELECT DISTINCT c.crimeId, NULL, outcomeType FROM c LEFT JOIN g ON g.crimeId = c.crimeId AND stage = 1)
SELECT f AS fromOutcome, t AS toOutcome, count(*) AS crimes,
       count(*) / (SELECT count(DISTINCT crimeId) FROM p q WHERE q.f IS NOT DISTINCT FROM p.f) AS share
FROM p GROUP BY f, t
"""

CRIME_STATUS_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT crimeId FROM street_reports WHERE {_HAS_ID}),
n AS (
  SELECT crimeId, split_part(sourceFile, '/', 1) AS fileMonth, outcomeType AS text, 1 AS kind FROM crime_outcomes JOIN c USING (crimeId)
  UNION ALL SELECT crimeId, split_part(sourceFile, '/', 1), lastOutcomeCategory, 2 FROM street_reports JOIN c USING (crimeId)),
b AS (SELECT crimeId, fileMonth, min(kind) AS kind FROM n WHERE text IS NOT NULL GROUP BY crimeId, fileMonth),
s AS (SELECT crimeId, fileMonth, list_sort(list(DISTINCT text)) AS statuses FROM n JOIN b USING (crimeId, fileMonth, kind)
      WHERE text IS NOT NULL GROUP BY crimeId, fileMonth),
h AS (SELECT *, lag(statuses) OVER (PARTITION BY crimeId ORDER BY fileMonth) AS earlier FROM s)
SELECT crimeId, fileMonth AS validFrom, lead(fileMonth) OVER (PARTITION BY crimeId ORDER BY fileMonth) AS validTo, statuses
FROM h WHERE earlier IS NULL OR earlier <> statuses
"""
