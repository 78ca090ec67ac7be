"""The base table: street reports joined to their outcomes.

Every street report that carries a crime id is paired with every outcome row
of exactly the same id; a report without outcomes gives one row. An id with
``m`` reports and ``n`` outcomes therefore yields ``m * max(n, 1)`` rows, and
all KPIs count those rows (a crime with three outcomes counts three times).
Outcomes without a report vanish. ``lastOutcome`` is the matched outcome when
it is not null, else the report's own ``lastOutcomeCategory``.

Scale notes
-----------
The join fans out, and one crime id may hold a large share of all outcome
rows. The jobs therefore never join raw outcome rows. Outcomes are first
reduced to ``(crimeId, outcomeType, n)`` with map-side partial aggregation,
which collapses exact repeats and bounds what any id brings to the join by
its number of distinct outcome texts. The join result is a *weighted base*:
one row per (report row, outcome text) with a row count ``rows``. KPIs sum
``rows`` and never materialise the fan-out.

Where the actual rows are needed (the stored base table), ``expand_rows``
unrolls the weights. Weights are cut into chunks of ``EXPAND_CHUNK`` rows, which
are dealt out over the cluster before unrolling, so a hot id never lands in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.columns import district_from_path, has_id, resolve_last_outcome
from crimelens.schemas import BASE_COLUMNS, SOURCE_FILE

# Largest number of identical rows one task unrolls from a single weighted row.
EXPAND_CHUNK = 10_000

PROJECTED_COLUMNS = [
    "crimeId",
    "districtName",
    "latitude",
    "longitude",
    "crimeType",
    "lastOutcomeCategory",
]


def filter_null_ids(df: DataFrame) -> DataFrame:
    """Keep rows whose crimeId is neither null nor ''; nothing is trimmed."""
    return df.where(has_id("crimeId"))


def with_district(df: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Add districtName derived from the file path column."""
    return df.withColumn("districtName", district_from_path(path_col))


def project_columns(street: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """The six street columns the base table needs, for reports with an id."""
    return filter_null_ids(street).select(
        "crimeId",
        district_from_path(path_col).alias("districtName"),
        "latitude",
        "longitude",
        "crimeType",
        "lastOutcomeCategory",
    )


def outcome_rows(outcomes: DataFrame) -> DataFrame:
    """Outcome rows with an id, reduced to crimeId and outcomeType."""
    return filter_null_ids(outcomes).select("crimeId", "outcomeType")


def outcome_type_counts(outcomes: DataFrame) -> DataFrame:
    """(crimeId, outcomeType, n): outcome rows per id and outcome text.

    Partial aggregation before the shuffle collapses repeated outcome rows,
    so a crime id with a huge number of outcomes shuffles few rows.
    """
    return outcome_rows(outcomes).groupBy("crimeId", "outcomeType").agg(F.count(F.lit(1)).alias("n"))


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """(crimeId, n): number of outcome rows per id, one row per id."""
    return outcome_rows(outcomes).groupBy("crimeId").agg(F.count(F.lit(1)).alias("n"))


def weighted_pairs(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """The left join of reports to outcomes in run-length form.

    Columns: the six projected street columns, outcomeType and ``rows``, the
    number of joined rows this row stands for (1 for a report without
    outcomes).
    """
    left = project_columns(street, path_col)
    right = outcome_type_counts(outcomes)
    return left.join(right, "crimeId", "left").select(
        *PROJECTED_COLUMNS,
        "outcomeType",
        F.coalesce(F.col("n"), F.lit(1)).cast("long").alias("rows"),
    )


def weighted_base(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """The base table in run-length form: the six base columns plus ``rows``."""
    return weighted_pairs(street, outcomes, path_col).select(
        "crimeId",
        "districtName",
        "latitude",
        "longitude",
        "crimeType",
        resolve_last_outcome("outcomeType", "lastOutcomeCategory").alias("lastOutcome"),
        "rows",
    )


def report_weights(street: DataFrame, outcomes: DataFrame, keys: list[str], path_col: str = SOURCE_FILE) -> DataFrame:
    """Base rows per crime id and ``keys``, columns of the projected reports, as ``rows``.

    Enough for every count that does not look at the outcome text. Both sides
    are counted before the join, so an id with many reports or outcomes brings
    only a few rows to it.
    """
    reports = project_columns(street, path_col).groupBy("crimeId", *keys).agg(F.count(F.lit(1)).alias("reports"))
    return reports.join(outcome_totals(outcomes), "crimeId", "left").select(
        "crimeId", *keys, (F.col("reports") * F.coalesce(F.col("n"), F.lit(1))).alias("rows")
    )


def expand_rows(
    df: DataFrame, weight: str = "rows", chunk: int = EXPAND_CHUNK, index_col: str | None = None, spread: bool = True
) -> DataFrame:
    """Unroll a run-length DataFrame: each row appears ``weight`` times.

    Every row is cut into chunks of at most ``chunk`` copies, and the chunks
    are dealt out over the session's shuffle partitions before they are
    unrolled, so many tasks share the rows of a hot key. Callers that shuffle
    the rows next anyway turn this dealing off with ``spread``. With
    ``index_col`` each copy also gets its number 0..weight-1.
    """
    cols = [c for c in df.columns if c != weight]
    # Given explicitly, so that adaptive execution does not merge the few chunk rows into one task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.col(weight).cast("long") - 1
    chunks = df.where(last >= 0).select(
        *cols, last.alias("_last"), F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(chunk).cast("long"))).alias("_first")
    )
    copies = F.explode(F.sequence("_first", F.least(F.col("_first") + chunk - 1, F.col("_last"))))
    if spread:
        chunks = chunks.repartition(tasks)
    unrolled = chunks.select(*cols, copies.alias(index_col or "_copy"))
    return unrolled if index_col else unrolled.drop("_copy")


def left_join_outcomes(street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Every report paired with every outcome of the same id, one row per pair.

    Columns: the six projected street columns and outcomeType (null when the
    report has no outcome).
    """
    return expand_rows(weighted_pairs(street, outcomes, path_col))


def build_base_table(
    street: DataFrame, outcomes: DataFrame, path_col: str = SOURCE_FILE, spread: bool = True
) -> DataFrame:
    """The base table, one row per joined pair or unmatched report."""
    return expand_rows(weighted_base(street, outcomes, path_col), spread=spread).select(*BASE_COLUMNS)


# Expected-result SQL (DuckDB dialect) over the tables street_reports and
# crime_outcomes, stating what the jobs above return.

DISTRICT_FROM_SOURCE_FILE_SQL = """
CASE WHEN len(string_split(rtrim(split_part(regexp_extract(sourceFile, '[^/]*$'), '.', 1), '-'), '-')) < 4
     THEN ''
     ELSE array_to_string(list_slice(
            string_split(rtrim(split_part(regexp_extract(sourceFile, '[^/]*$'), '.', 1), '-'), '-'),
            3,
            len(string_split(rtrim(split_part(regexp_extract(sourceFile, '[^/]*$'), '.', 1), '-'), '-')) - 1),
          ' ')
END
"""

PROJECT_COLUMNS_SQL = f"""
SELECT crimeId, {DISTRICT_FROM_SOURCE_FILE_SQL} AS districtName, latitude, longitude,
       crimeType, lastOutcomeCategory
FROM street_reports
WHERE crimeId IS NOT NULL AND crimeId <> ''
"""

LEFT_JOIN_OUTCOMES_SQL = f"""
SELECT s.crimeId, s.districtName, s.latitude, s.longitude, s.crimeType,
       s.lastOutcomeCategory, o.outcomeType
FROM ({PROJECT_COLUMNS_SQL}) s
LEFT JOIN (SELECT crimeId, outcomeType FROM crime_outcomes
           WHERE crimeId IS NOT NULL AND crimeId <> '') o
  ON s.crimeId = o.crimeId
"""

BASE_TABLE_SQL = f"""
SELECT crimeId, districtName, latitude, longitude, crimeType,
       coalesce(outcomeType, lastOutcomeCategory) AS lastOutcome
FROM ({LEFT_JOIN_OUTCOMES_SQL})
"""

FILTER_NULL_IDS_SQL = "SELECT * FROM street_reports WHERE crimeId IS NOT NULL AND crimeId <> ''"

RESOLVE_LAST_OUTCOME_SQL = f"""
SELECT crimeId, outcomeType, lastOutcomeCategory, coalesce(outcomeType, lastOutcomeCategory) AS lastOutcome
FROM ({LEFT_JOIN_OUTCOMES_SQL})
"""

DISTRICT_FROM_FILENAME_SQL = f"""
SELECT sourceFile, {DISTRICT_FROM_SOURCE_FILE_SQL} AS districtName
FROM (SELECT DISTINCT sourceFile FROM street_reports)
"""
