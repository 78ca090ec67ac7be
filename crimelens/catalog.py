"""Runnable jobs over a folder of tables.

Each function takes a session and the folder holding ``street_reports``,
``crime_outcomes`` and ``police_districts`` as Parquet, and returns the job's
result as a DataFrame. Each job first applies the runtime options of
``crimelens.session.tune`` to the session. Jobs that store tables write them
to a fresh folder under the session's checkpoint directory
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crimelens.operators import approx, base, cases, kpis, monthly, outcomes, prediction, quality, release, spatial
from crimelens.plans import merge, publish, reconcile, register, reports, revisions
from crimelens.schemas import BASE_SCHEMA
from crimelens.session import tune, work_folder
from crimelens.sources import tables
from crimelens.sources.stored_tables import TableNotFoundError, read_table, write_table


def job(fn: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Mark a runnable job: the session gets the runtime options of ``tune`` first."""

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        tune(spark)
        return fn(spark, data_dir)

    return run


def _inputs(spark: SparkSession, data_dir: str):
    return tables.street_reports(spark, data_dir), tables.crime_outcomes(spark, data_dir)


# The base table and its parts


@job
def build_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base table, one row per joined pair or unmatched report."""
    return base.build_base_table(*_inputs(spark, data_dir))


@job
def filter_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows whose crimeId is neither null nor ''; nothing is trimmed."""
    return base.filter_null_ids(tables.street_reports(spark, data_dir))


@job
def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six street columns the base table needs, for reports with an id."""
    return base.project_columns(tables.street_reports(spark, data_dir))


@job
def left_join_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report paired with every outcome of the same id, one row per pair."""
    return base.left_join_outcomes(*_inputs(spark, data_dir))


@job
def resolve_last_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each joined row's resolved outcome: the matched outcome, else the report's own status."""
    from crimelens.functions.columns import resolve_last_outcome as resolve

    joined = base.left_join_outcomes(*_inputs(spark, data_dir))
    return joined.select("crimeId", "outcomeType", "lastOutcomeCategory", resolve().alias("lastOutcome"))


@job
def district_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district name encoded in each street file name."""
    from crimelens.functions.columns import district_from_path

    files = tables.street_reports(spark, data_dir).select("sourceFile").distinct()
    return files.select("sourceFile", district_from_path("sourceFile").alias("districtName"))


# KPIs


@job
def different_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crime types of the base table."""
    return kpis.different_crimes(tables.street_reports(spark, data_dir))


@job
def crimes_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows per district, all months together."""
    return kpis.crimes_by_district(*_inputs(spark, data_dir))


@job
def crimes_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows per crime type; null is a group."""
    return kpis.crimes_by_crime_type(*_inputs(spark, data_dir))


@job
def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crime-type counts numbered from most to fewest rows, ties by type, null last."""
    return kpis.sort_by_count_desc(kpis.crimes_by_crime_type(*_inputs(spark, data_dir)), "crimeType")


@job
def crimes_by_district_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows per (district, crime type)."""
    return kpis.crimes_by_district_and_type(*_inputs(spark, data_dir))


@job
def distinct_crimes_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crime ids next to the fanned-out base row count, per district."""
    return kpis.distinct_crimes_by_district(*_inputs(spark, data_dir))


@job
def crime_type_share_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crime type's share of its district's base rows."""
    return kpis.crime_type_share_by_district(*_inputs(spark, data_dir))


@job
def top_crime_types_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three crime types with most base rows in each district."""
    return kpis.top_crime_types_per_district(*_inputs(spark, data_dir), k=3)


@job
def outcome_mix_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows per (crime type, resolved outcome) and their share within the type."""
    return kpis.outcome_mix_by_crime_type(*_inputs(spark, data_dir))


@job
def cube_district_type_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows for every subset of {district, crime type, outcome}."""
    return kpis.cube_district_type_outcome(*_inputs(spark, data_dir))


@job
def rollup_region_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows by region and district, with region subtotals and a grand total."""
    return kpis.rollup_region_district(*_inputs(spark, data_dir), tables.police_districts(spark, data_dir))


@job
def district_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of the crime-type mixes of every pair of districts."""
    return kpis.district_similarity(*_inputs(spark, data_dir))


# Monthly series


@job
def crimes_by_district_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct crime ids per (district, month text)."""
    return monthly.crimes_by_district_month(tables.street_reports(spark, data_dir))


@job
def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly crimes with the previous month's figure and the change."""
    return monthly.month_over_month_change(tables.street_reports(spark, data_dir))


@job
def rolling_three_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes summed over the month and up to two months before it."""
    return monthly.rolling_three_month_counts(tables.street_reports(spark, data_dir))


@job
def district_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts ranked by distinct crimes within each published month; ties share a rank."""
    return monthly.district_rank_by_month(tables.street_reports(spark, data_dir))


@job
def pivot_type_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crimes per crime type, one column per published month."""
    return monthly.pivot_type_by_month(tables.street_reports(spark, data_dir))


@job
def trend_slope_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of monthly crimes against month index (0..14), and the mean."""
    return monthly.trend_slope_by_district(tables.street_reports(spark, data_dir))


@job
def anomalous_district_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-months more than two standard deviations from the district's mean."""
    return monthly.anomalous_district_months(tables.street_reports(spark, data_dir))


@job
def monthly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district's crimes for the last published month."""
    return monthly.monthly_count_forecast(tables.street_reports(spark, data_dir))


@job
def outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a crime of 2019-04 to 2019-06 gets an outcome record."""
    return prediction.outcome_classifier(*_inputs(spark, data_dir))


# Reports and outcomes


@job
def reports_without_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street rows with an id that no outcome row carries; all columns, repeats kept."""
    return outcomes.reports_without_outcomes(*_inputs(spark, data_dir))


@job
def orphan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows with an id that no street row carries: the rows the base table loses."""
    return outcomes.orphan_outcomes(*_inputs(spark, data_dir))


@job
def crime_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crime id: report rows, outcome rows, and the base rows they yield."""
    return outcomes.crime_fanout_profile(*_inputs(spark, data_dir))


@job
def resolution_rate_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each district's distinct crimes that have at least one outcome row."""
    return outcomes.resolution_rate_by_district(*_inputs(spark, data_dir))


@job
def outcomes_by_force_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows, distinct crimes and missing outcome texts per filing force and month."""
    return outcomes.outcomes_by_force_month(tables.crime_outcomes(spark, data_dir))


@job
def latest_outcome_per_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reported crime with outcomes: the latest outcome month and the outcomes of that month."""
    return outcomes.latest_outcome_per_crime(*_inputs(spark, data_dir))


@job
def outcome_lag_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from a crime's first report to its first outcome, per crime type."""
    return outcomes.outcome_lag_by_crime_type(*_inputs(spark, data_dir))


@job
def outcome_lag_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from a crime's first report to its first outcome, per district."""
    return outcomes.outcome_lag_by_district(*_inputs(spark, data_dir))


# Input quality


@job
def validate_street_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every street row with its failed rules; accepted rows and the quarantine are stored."""
    checked = quality.validate_street_rows(tables.street_reports(spark, data_dir))
    return _store_checked(spark, checked, "street-validation")


@job
def validate_outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outcome row with its failed rules; accepted rows and the quarantine are stored."""
    street, outcome_rows = _inputs(spark, data_dir)
    checked = quality.validate_outcome_rows(outcome_rows, street)
    return _store_checked(spark, checked, "outcome-validation")


def _store_checked(spark: SparkSession, checked: DataFrame, name: str) -> DataFrame:
    """Store accepted rows and the quarantine in one run; return both, read back."""
    root = work_folder(spark, name)
    write_table(checked, root, partition_by=["accepted"])
    return spark.read.schema(checked.schema).parquet(root).select(*checked.columns)


@job
def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct street rows that occur more than once, with their number of copies."""
    return quality.exact_duplicate_rows(tables.street_reports(spark, data_dir))


@job
def conflicting_crime_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime ids with at least two distinct street rows, and how they differ."""
    return quality.conflicting_crime_reports(tables.street_reports(spark, data_dir))


@job
def latest_report_per_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """One street row per crime id: the one from the latest file month."""
    return quality.latest_report_per_crime(tables.street_reports(spark, data_dir))


@job
def crime_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime-type texts with their canonical form and number of variants of that form."""
    return quality.crime_type_variants(tables.street_reports(spark, data_dir))


@job
def district_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """District names derived from file names, checked against the known forces."""
    return quality.district_name_variants(
        tables.street_reports(spark, data_dir), tables.police_districts(spark, data_dir)
    )


@job
def late_filed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose month lies before the month of the file they arrived in, by lag."""
    return quality.late_filed_reports(tables.street_reports(spark, data_dir))


@job
def cross_border_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows reported by one force for a place in another force's area, per pair of forces."""
    return quality.cross_border_reports(tables.street_reports(spark, data_dir))


@job
def reports_far_from_force_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows placed more than 100 km from the centre of the force that filed them."""
    return quality.reports_far_from_force_centre(
        tables.street_reports(spark, data_dir), tables.police_districts(spark, data_dir)
    )


@job
def missing_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """(slug, month) pairs whose expected street file never arrived."""
    return quality.missing_monthly_files(
        tables.street_reports(spark, data_dir), tables.police_districts(spark, data_dir)
    )


# Spatial


@job
def grid_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct crimes per 0.01-degree latitude/longitude cell."""
    return spatial.grid_cell_counts(tables.street_reports(spark, data_dir))


@job
def crimes_near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crimes and rows per crime type within 1.5 km of 51.49 N, 0.11 W."""
    return spatial.crimes_near_point(tables.street_reports(spark, data_dir), 51.49, -0.11, 1500.0)


@job
def near_repeat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of crimes of the same type and month within 200 metres."""
    return spatial.near_repeat_pairs(tables.street_reports(spark, data_dir), 200.0)


@job
def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Getis-Ord Gi* z-scores of crime counts over 0.01-degree grid cells."""
    return spatial.hotspot_significance(tables.street_reports(spark, data_dir))


@job
def crimes_by_lsoa_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct crimes per small area and published month."""
    return spatial.crimes_by_lsoa_month(tables.street_reports(spark, data_dir))


@job
def lsoa_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty small areas with most distinct crimes."""
    return spatial.lsoa_hotspots(tables.street_reports(spark, data_dir), k=20)


@job
def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with at least five distinct crimes in one month, per district."""
    return spatial.repeat_locations(tables.street_reports(spark, data_dir), min_crimes=5)


@job
def kmeans_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten k-means clusters of crime locations, with centres and sizes."""
    return spatial.kmeans_hotspots(tables.street_reports(spark, data_dir), k=10)


# Approximate answers and samples


@job
def approx_distinct_crimes_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct crime ids per district of the base table."""
    return approx.approx_distinct_crimes_by_district(tables.street_reports(spark, data_dir))


@job
def approx_lsoa_crime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of distinct crimes per small area."""
    return approx.approx_lsoa_crime_quantiles(tables.street_reports(spark, data_dir))


@job
def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location texts holding at least one percent of the report rows with an id."""
    return approx.approx_frequent_locations(tables.street_reports(spark, data_dir))


@job
def sample_base_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded one-percent Bernoulli sample of base rows."""
    return approx.sample_base_by_district(*_inputs(spark, data_dir), fraction=0.01, seed=17)


# Stored tables and the read endpoints


@job
def publish_crime_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the base table and its three KPI tables; (tableName, rowCount) of each, read back."""
    paths = publish.PublishedPaths.under(work_folder(spark, "published"))
    return publish.publish_crime_tables(spark, *_inputs(spark, data_dir), paths)


def _published(spark: SparkSession, data_dir: str) -> publish.PublishedPaths:
    paths = publish.PublishedPaths.under(work_folder(spark, "published"))
    publish.publish_crime_tables(spark, *_inputs(spark, data_dir), paths)
    return paths


@job
def get_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 rows of the published base table, as the get-data endpoint serves them."""
    return reports.get_data(spark, _published(spark, data_dir).base, 100)


@job
def get_crimes_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 districts with most base rows, read from the published ranking."""
    return reports.get_crimes_by_district(spark, _published(spark, data_dir).crimes_by_district, 10)


@job
def get_crimes_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole published crime-type ranking, most rows first."""
    return reports.get_crimes_by_crime_type(spark, _published(spark, data_dir).crimes_by_crime_type)


@job
def get_different_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published list of distinct crime types."""
    return reports.get_different_crimes(spark, _published(spark, data_dir).different_crimes)


@job
def paged_base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 (rows 101-150) of the base table in a fixed order, with positions."""
    path = work_folder(spark, "pages")
    reports.store_pages(base.build_base_table(*_inputs(spark, data_dir), spread=False), path)
    return reports.read_page(spark, path, page=3, page_size=50)


@job
def kpi_result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three KPI answer documents (type list, district and type rankings) as JSON."""
    street, outcome_rows = _inputs(spark, data_dir)
    return reports.kpi_result_documents(
        kpis.different_crimes(street),
        kpis.crimes_by_district(street, outcome_rows),
        kpis.crimes_by_crime_type(street, outcome_rows),
    )


@job
def export_base_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base table as JSON Lines (nulls kept) and return the written lines."""
    path = work_folder(spark, "base-json")
    reports.export_json_lines(base.build_base_table(*_inputs(spark, data_dir)), path)
    return reports.read_json_lines(spark, path)


@job
def write_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store another table, replace it with the base table, and read the result back."""
    street, outcome_rows = _inputs(spark, data_dir)
    path = work_folder(spark, "overwrite")
    write_table(kpis.crimes_by_district(street, outcome_rows), path)
    write_table(base.build_base_table(street, outcome_rows), path)
    return read_table(spark, path, BASE_SCHEMA)


@job
def scan_parquet_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the base table with shuffled columns and read it back under its schema by name."""
    path = work_folder(spark, "typed")
    shuffled = ["lastOutcome", "crimeType", "longitude", "latitude", "districtName", "crimeId"]
    reports.store_with_column_order(base.build_base_table(*_inputs(spark, data_dir)), path, shuffled)
    missing = work_folder(spark, "absent")
    try:
        read_table(spark, missing, BASE_SCHEMA)
    except TableNotFoundError:
        pass
    else:
        raise AssertionError(f"reading {missing} should have failed")
    return read_table(spark, path, BASE_SCHEMA)


@job
def store_base_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the base table in one folder per district and read it back whole."""
    path = work_folder(spark, "base-by-district")
    reports.store_base_by_district(base.build_base_table(*_inputs(spark, data_dir), spread=False), path)
    return reports.read_base_by_district(spark, path)


@job
def merge_late_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a stored base table current month by month; the table after the last month."""
    return merge.merge_late_outcomes(*_inputs(spark, data_dir), work_folder(spark, "merge"))



# Revisions of the published tables


@job
def withdraw_published_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published base table after the files of June 2019 were taken back."""
    corrected = publish.PublishedPaths.under(work_folder(spark, "corrected"))
    return revisions.withdraw_month(spark, _published(spark, data_dir), corrected, *_inputs(spark, data_dir), month="2019-06")


@job
def publish_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows whose number changed when the files of September 2019 arrived."""
    return revisions.change_feed(*_inputs(spark, data_dir), new_month="2019-09")


@job
def reconcile_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every input row, file by file, checked against the published base table."""
    return reconcile.reconcile_input_files(spark, *_inputs(spark, data_dir), _published(spark, data_dir).base)


@job
def publish_crime_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per crime, stored with KPI tables that count crimes."""
    paths = publish.PublishedPaths.under(work_folder(spark, "register"))
    return register.publish_crime_register(spark, *_inputs(spark, data_dir), paths)


@job
def get_data_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The get-data answer document with 100 rows of the published base table."""
    return reports.data_document(spark, _published(spark, data_dir).base, 100)


@job
def anonymous_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime counts in the finest area detail with at least five crimes a group."""
    return release.anonymous_area_counts(tables.street_reports(spark, data_dir), k=5)


# The course of single crimes


@job
def crime_case_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crime's reports and outcomes as one nested record."""
    return cases.crime_case_documents(*_inputs(spark, data_dir))


@job
def case_backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes that still await their first outcome at the end of each month, per district."""
    return cases.case_backlog_by_month(*_inputs(spark, data_dir))


@job
def time_to_outcome_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of an outcome within so many months of the report, per crime type."""
    return cases.time_to_outcome_curve(*_inputs(spark, data_dir))


@job
def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How cases move from the report to outcomes, and where they stop."""
    return cases.outcome_transitions(*_inputs(spark, data_dir))


@job
def crime_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set of statuses of each crime, with the file months for which it held."""
    return cases.crime_status_history(*_inputs(spark, data_dir))
