"""Monthly series per district and per crime type, and the trend jobs on them.

The series counts distinct crime ids per district and month over street rows
with an id. Month text is taken as given; the trend jobs keep only the
fifteen published months and fill months without crimes with 0. Every window
here is partitioned by district or month over already aggregated rows (at
most fifteen per district), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimelens.functions.columns import district_from_path, is_valid_month
from crimelens.operators.base import DISTRICT_FROM_SOURCE_FILE_SQL, filter_null_ids
from crimelens.schemas import SOURCE_FILE, VALID_MONTHS

_MONTH_LIST = ", ".join(f"'{m}'" for m in VALID_MONTHS)


def crimes_by_district_month(street: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Rows and distinct crime ids per (district, month text)."""
    return (
        filter_null_ids(street)
        .select(district_from_path(path_col).alias("districtName"), "month", "crimeId")
        .groupBy("districtName", "month")
        .agg(F.count(F.lit(1)).alias("reports"), F.countDistinct("crimeId").alias("crimes"))
    )


def monthly_series(street: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """(districtName, month, monthIndex, crimes) for all fifteen months.

    Every district with a crime in a published month gets all fifteen months;
    months without crimes hold 0. The month grid is built per district with
    an explode over the constant month list, not with a cross join.
    """
    counts = (
        filter_null_ids(street)
        .where(is_valid_month("month"))
        .select(district_from_path(path_col).alias("districtName"), "month", "crimeId")
        .groupBy("districtName", "month")
        .agg(F.countDistinct("crimeId").alias("crimes"))
    )
    months = F.array(*[F.lit(m) for m in VALID_MONTHS])
    grid = counts.select("districtName").distinct().select(
        "districtName", F.posexplode(months).alias("monthIndex", "month")
    )
    return grid.join(counts, ["districtName", "month"], "left").select(
        "districtName",
        "month",
        F.col("monthIndex").cast("int").alias("monthIndex"),
        F.coalesce(F.col("crimes"), F.lit(0)).cast("long").alias("crimes"),
    )


def _by_district():
    return Window.partitionBy("districtName").orderBy("monthIndex")


def month_over_month_change(street: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Monthly crimes with the previous month's figure and the change."""
    series = monthly_series(street, path_col)
    prev = F.lag("crimes").over(_by_district())
    return series.select(
        "districtName",
        "month",
        "crimes",
        prev.alias("previousCrimes"),
        (F.col("crimes") - prev).alias("change"),
    )


def rolling_three_month_counts(street: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Crimes summed over the month and up to two months before it."""
    w = _by_district().rowsBetween(-2, 0)
    series = monthly_series(street, path_col)
    return series.select(
        "districtName",
        "month",
        "crimes",
        F.sum("crimes").over(w).cast("long").alias("crimes3"),
        F.count(F.lit(1)).over(w).cast("int").alias("monthsInWindow"),
    )


def district_rank_by_month(street: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Districts ranked by distinct crimes within each published month; ties share a rank."""
    counts = crimes_by_district_month(street, path_col).where(is_valid_month("month"))
    w = Window.partitionBy("month").orderBy(F.col("crimes").desc())
    return counts.select("month", "districtName", "crimes", F.rank().over(w).cast("int").alias("rank"))


def pivot_type_by_month(street: DataFrame) -> DataFrame:
    """Distinct crimes per crime type, one column per published month.

    Counts are aggregated to (type, month) first; the pivot then runs over
    that small table with a fixed list of months, so Spark does not need to
    scan for the pivot values.
    """
    counts = (
        filter_null_ids(street)
        .where(is_valid_month("month"))
        .groupBy("crimeType", "month")
        .agg(F.countDistinct("crimeId").alias("crimes"))
    )
    wide = counts.groupBy("crimeType").pivot("month", VALID_MONTHS).agg(F.first("crimes"))
    return wide.select(
        "crimeType",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias("m" + m.replace("-", "_")) for m in VALID_MONTHS],
    )


def trend_slope_by_district(street: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Least-squares slope of monthly crimes against month index (0..14), and the mean."""
    series = monthly_series(street, path_col)
    n = len(VALID_MONTHS)
    x_mean = (n - 1) / 2.0
    sxx = sum((i - x_mean) ** 2 for i in range(n))
    return series.groupBy("districtName").agg(
        (F.sum((F.col("monthIndex") - F.lit(x_mean)) * F.col("crimes")) / F.lit(sxx)).alias("slope"),
        (F.sum("crimes") / F.lit(float(n))).alias("meanCrimes"),
    )


def anomalous_district_months(street: DataFrame, z_limit: float = 2.0, path_col: str = SOURCE_FILE) -> DataFrame:
    """District-months whose crimes lie more than ``z_limit`` standard deviations from the district mean.

    Mean and population standard deviation run over the fifteen months; a
    district with no variation flags nothing. With S the sum and Q the sum of
    squares of a district's n monthly counts, z = (n * crimes - S) /
    sqrt(n * Q - S * S), which equals (crimes - mean) / sd and is computed from
    exact integer sums, so it does not depend on summation order.
    """
    series = monthly_series(street, path_col)
    n = len(VALID_MONTHS)
    w = Window.partitionBy("districtName")
    exact = F.col("crimes").cast("decimal(18,0)")  # squares of large counts exceed a long
    stats = series.select(
        "districtName",
        "month",
        "crimes",
        F.sum(exact).over(w).alias("s"),
        F.sum(exact * exact).over(w).alias("q"),
    )
    spread = F.col("q") * n - F.col("s") * F.col("s")
    return (
        stats.where(spread > 0)
        .select(
            "districtName",
            "month",
            "crimes",
            ((F.col("crimes") * n - F.col("s")).cast("double") / F.sqrt(spread.cast("double"))).alias("z"),
        )
        .where(F.abs(F.col("z")) > z_limit)
    )


def monthly_count_forecast(street: DataFrame, window: int = 6, path_col: str = SOURCE_FILE) -> DataFrame:
    """Forecast each district's crimes for the last published month.

    The model sees the first fourteen months only and predicts the mean of
    the last ``window`` of them: monthly counts per district are noisy, and a
    six-month moving average trades a little lag for much less noise than
    carrying the last month forward.
    """
    series = monthly_series(street, path_col)
    last = len(VALID_MONTHS) - 1
    recent = series.where((F.col("monthIndex") >= last - window) & (F.col("monthIndex") < last))
    return recent.groupBy("districtName").agg(
        F.greatest(F.lit(0.0), F.avg("crimes")).cast("double").alias("forecast")
    )


# Expected-result SQL (DuckDB dialect) over street_reports.

CRIMES_BY_DISTRICT_MONTH_SQL = f"""
SELECT {DISTRICT_FROM_SOURCE_FILE_SQL} AS districtName, month,
       count(*) AS reports, count(DISTINCT crimeId) AS crimes
FROM street_reports WHERE crimeId IS NOT NULL AND crimeId <> ''
GROUP BY ALL
"""

MONTHLY_SERIES_SQL = f"""
WITH c AS (
  SELECT districtName, month, crimes FROM ({CRIMES_BY_DISTRICT_MONTH_SQL})
  WHERE month IN ({_MONTH_LIST})
),
m AS (SELECT unnest([{_MONTH_LIST}]) AS month),
g AS (SELECT DISTINCT c.districtName, m.month FROM c, m)
SELECT g.districtName, g.month, coalesce(c.crimes, 0) AS crimes
FROM g LEFT JOIN c USING (districtName, month)
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
SELECT districtName, month, crimes,
       lag(crimes) OVER (PARTITION BY districtName ORDER BY month) AS previousCrimes,
       crimes - lag(crimes) OVER (PARTITION BY districtName ORDER BY month) AS change
FROM ({MONTHLY_SERIES_SQL})
"""

ROLLING_THREE_MONTH_COUNTS_SQL = f"""
SELECT districtName, month, crimes,
       sum(crimes) OVER w AS crimes3,
       CAST(count(*) OVER w AS INTEGER) AS monthsInWindow
FROM ({MONTHLY_SERIES_SQL})
WINDOW w AS (PARTITION BY districtName ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

DISTRICT_RANK_BY_MONTH_SQL = f"""
SELECT month, districtName, crimes,
       CAST(rank() OVER (PARTITION BY month ORDER BY crimes DESC) AS INTEGER) AS rank
FROM ({CRIMES_BY_DISTRICT_MONTH_SQL}) WHERE month IN ({_MONTH_LIST})
"""

PIVOT_TYPE_BY_MONTH_SQL = "SELECT crimeType, " + ", ".join(
    f"count(DISTINCT crimeId) FILTER (WHERE month = '{m}') AS m{m.replace('-', '_')}" for m in VALID_MONTHS
) + f"""
FROM street_reports
WHERE crimeId IS NOT NULL AND crimeId <> '' AND month IN ({_MONTH_LIST})
GROUP BY crimeType
"""

TREND_SLOPE_BY_DISTRICT_SQL = f"""
WITH s AS (
  SELECT districtName, crimes,
         (CAST(substr(month, 1, 4) AS INTEGER) - 2018) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 7 AS x
  FROM ({MONTHLY_SERIES_SQL})
)
SELECT districtName, sum((x - 7.0) * crimes) / 280.0 AS slope, sum(crimes) / 15.0 AS meanCrimes
FROM s GROUP BY districtName
"""

ANOMALOUS_DISTRICT_MONTHS_SQL = f"""
WITH s AS (
  SELECT districtName, month, crimes,
         sum(crimes) OVER (PARTITION BY districtName) AS s,
         sum(crimes * crimes) OVER (PARTITION BY districtName) AS q
  FROM ({MONTHLY_SERIES_SQL})
),
z AS (
  SELECT districtName, month, crimes,
         CAST(crimes * 15 - s AS DOUBLE) / sqrt(CAST(q * 15 - s * s AS DOUBLE)) AS z
  FROM s WHERE q * 15 - s * s > 0
)
SELECT * FROM z WHERE abs(z) > 2
"""
