"""Changing what has been published: taking a month back, and telling consumers what changed.

Both look only at crimes that the months in question mention. A crime's base
rows depend on rows of its own id alone, so those of all other crimes stay as
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.columns import district_from_path, file_month, resolve_last_outcome
from crimelens.operators.base import BASE_TABLE_SQL, build_base_table, expand_rows, filter_null_ids
from crimelens.plans.publish import PublishedPaths, store_with_kpis
from crimelens.schemas import BASE_COLUMNS, BASE_SCHEMA, SOURCE_FILE
from crimelens.session import work_folder
from crimelens.sources.stored_tables import read_table, write_table


def mentioned_ids(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The crime ids in either table, stored so that joins know their number."""
    spark = street.sparkSession
    path = work_folder(spark, "mentioned-ids")
    ids = [filter_null_ids(rows).select("crimeId") for rows in (street, outcomes)]
    write_table(ids[0].union(ids[1]).distinct(), path)
    return read_table(spark, path)


def rebuild_crimes(base: DataFrame, ids: DataFrame, street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The base table with all rows of the given crimes joined afresh from ``street`` and ``outcomes``."""
    rebuilt = build_base_table(street.join(ids, "crimeId", "left_semi"), outcomes.join(ids, "crimeId", "left_semi"))
    return base.join(ids, "crimeId", "left_anti").select(*BASE_COLUMNS).unionByName(rebuilt)


def withdraw_month(
    spark: SparkSession, published: PublishedPaths, corrected: PublishedPaths, street: DataFrame, outcomes: DataFrame, month: str
) -> DataFrame:
    """Store the published tables anew as if the files of ``month`` had never arrived.

    ``street`` and ``outcomes`` are all input rows, with or without those of
    the month. Only crimes that its files mention are joined again. The four
    tables are written to ``corrected``, whose paths must differ from those
    of ``published``: readers change over once all of them are complete, and
    a stop partway leaves the published tables whole. Withdrawing a month a
    second time, or one without files, gives the same tables again. Returns
    the corrected base table.
    """
    withdrawn = file_month(SOURCE_FILE) == F.lit(month)
    touched = mentioned_ids(street.where(withdrawn), outcomes.where(withdrawn))
    base = read_table(spark, published.base, BASE_SCHEMA)
    store_with_kpis(spark, rebuild_crimes(base, touched, street.where(~withdrawn), outcomes.where(~withdrawn)), corrected)
    return read_table(spark, corrected.base, BASE_SCHEMA)


def change_feed(street: DataFrame, outcomes: DataFrame, new_month: str) -> DataFrame:
    """Base rows that ``new_month`` and later files add, remove or repeat, with their numbers before and after.

    One row per distinct base row that occurs ``previousCopies`` times without
    those files and a different number of times, ``currentCopies``, with them.
    Null equals null. An older report appears if new outcomes change its rows.
    """
    earlier = file_month(SOURCE_FILE) < F.lit(new_month)
    touched = mentioned_ids(street.where(~earlier), outcomes.where(~earlier))
    # Both versions come from one pass: every row counts for the current one, earlier rows also for the previous one.
    reports = filter_null_ids(street).withColumn("known", earlier)
    reports = reports.select("crimeId", "latitude", "longitude", "crimeType", "lastOutcomeCategory", "known", district_from_path(SOURCE_FILE).alias("districtName"))
    told = (
        filter_null_ids(outcomes)
        .select("crimeId", "outcomeType", earlier.cast("long").alias("known"))
        .join(touched, "crimeId", "left_semi")
        .groupBy("crimeId", "outcomeType")
        .agg(F.sum("known").alias("before"), F.count(F.lit(1)).alias("now"))
        .groupBy("crimeId")
        .agg(F.collect_list(F.struct("outcomeType", "before", "now")).alias("told"), F.sum("before").alias("toldBefore"))
    )
    # A report stands by itself in a version without outcomes of its id.
    alone = F.struct(
        F.lit(None).cast("string").alias("outcomeType"),
        (F.coalesce("toldBefore", F.lit(0)) == 0).cast("long").alias("before"),
        F.col("told").isNull().cast("long").alias("now"),
    )
    rows = (
        reports.join(touched, "crimeId", "left_semi")
        .join(told, "crimeId", "left")
        .withColumn("outcome", F.explode(F.concat(F.array(alone), F.coalesce("told", F.array().cast("array<struct<outcomeType:string,before:bigint,now:bigint>>")))))
        .withColumn("lastOutcome", resolve_last_outcome("outcome.outcomeType", "lastOutcomeCategory"))
    )
    copies = rows.groupBy(*BASE_COLUMNS).agg(
        F.sum(F.when(F.col("known"), F.col("outcome.before")).otherwise(0)).alias("previousCopies"),
        F.sum("outcome.now").alias("currentCopies"),
    )
    return copies.where("previousCopies != currentCopies")


def apply_change_feed(base: DataFrame, feed: DataFrame) -> DataFrame:
    """The base table that a consumer holding ``base`` gets from a change feed."""
    held = base.groupBy(*BASE_COLUMNS).agg(F.count(F.lit(1)).alias("held")).withColumn("told", F.lit(None).cast("long"))
    told = feed.select(*BASE_COLUMNS, F.lit(None).cast("long").alias("held"), F.col("currentCopies").alias("told"))
    rows = held.union(told).groupBy(*BASE_COLUMNS).agg(F.coalesce(F.max("told"), F.max("held")).alias("rows"))
    return expand_rows(rows).select(*BASE_COLUMNS)


# Expected-result SQL (DuckDB dialect) over street_reports and crime_outcomes.


def _base_without(rows: str) -> str:
    """The base table of the rows that a condition on ``fileMonth`` keeps."""
    kept = "(SELECT * FROM {0} WHERE split_part(sourceFile, '/', 1) {1})"
    return BASE_TABLE_SQL.replace("FROM street_reports", "FROM " + kept.format("street_reports", rows)).replace(
        "FROM crime_outcomes", "FROM " + kept.format("crime_outcomes", rows)
    )


BASE_WITHOUT_JUNE_2019_SQL = _base_without("<> '2019-06'")

CHANGES_OF_SEPTEMBER_2019_SQL = f"""
SELECT crimeId, districtName, latitude, longitude, crimeType, lastOutcome,
       count(*) FILTER (version = 1) AS previousCopies, count(*) FILTER (version = 2) AS currentCopies
FROM (SELECT *, 1 AS version FROM ({_base_without("< '2019-09'")}) UNION ALL SELECT *, 2 FROM ({BASE_TABLE_SQL}))
GROUP BY ALL HAVING previousCopies <> currentCopies
"""
