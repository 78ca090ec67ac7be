"""Each job compared, as a multiset of rows, with expected-result SQL run by DuckDB.

Runs on a regular and on a dirty copy of the tables (nulls, repeated rows,
repeated keys, odd file names).
"""

from __future__ import annotations

import pytest

from crimelens import catalog
from crimelens.operators import base, cases, kpis, monthly, outcomes, quality, release, spatial
from crimelens.plans import publish, reconcile, register, reports, revisions
from tests.helpers import assert_same_multiset

CASES = {
    "build_base_table": base.BASE_TABLE_SQL,
    "filter_null_ids": base.FILTER_NULL_IDS_SQL,
    "project_columns": base.PROJECT_COLUMNS_SQL,
    "left_join_outcomes": base.LEFT_JOIN_OUTCOMES_SQL,
    "resolve_last_outcome": base.RESOLVE_LAST_OUTCOME_SQL,
    "district_from_filename": base.DISTRICT_FROM_FILENAME_SQL,
    "different_crimes": kpis.DIFFERENT_CRIMES_SQL,
    "crimes_by_district": kpis.CRIMES_BY_DISTRICT_SQL,
    "crimes_by_crime_type": kpis.CRIMES_BY_CRIME_TYPE_SQL,
    "sort_by_count_desc": kpis.SORT_BY_COUNT_DESC_SQL,
    "crimes_by_district_and_type": kpis.CRIMES_BY_DISTRICT_AND_TYPE_SQL,
    "distinct_crimes_by_district": kpis.DISTINCT_CRIMES_BY_DISTRICT_SQL,
    "crime_type_share_by_district": kpis.CRIME_TYPE_SHARE_BY_DISTRICT_SQL,
    "top_crime_types_per_district": kpis.TOP_CRIME_TYPES_PER_DISTRICT_SQL,
    "outcome_mix_by_crime_type": kpis.OUTCOME_MIX_BY_CRIME_TYPE_SQL,
    "cube_district_type_outcome": kpis.CUBE_DISTRICT_TYPE_OUTCOME_SQL,
    "rollup_region_district": kpis.ROLLUP_REGION_DISTRICT_SQL,
    "district_similarity": kpis.DISTRICT_SIMILARITY_SQL,
    "crimes_by_district_month": monthly.CRIMES_BY_DISTRICT_MONTH_SQL,
    "month_over_month_change": monthly.MONTH_OVER_MONTH_CHANGE_SQL,
    "rolling_three_month_counts": monthly.ROLLING_THREE_MONTH_COUNTS_SQL,
    "district_rank_by_month": monthly.DISTRICT_RANK_BY_MONTH_SQL,
    "pivot_type_by_month": monthly.PIVOT_TYPE_BY_MONTH_SQL,
    "trend_slope_by_district": monthly.TREND_SLOPE_BY_DISTRICT_SQL,
    "anomalous_district_months": monthly.ANOMALOUS_DISTRICT_MONTHS_SQL,
    "reports_without_outcomes": outcomes.REPORTS_WITHOUT_OUTCOMES_SQL,
    "orphan_outcomes": outcomes.ORPHAN_OUTCOMES_SQL,
    "crime_fanout_profile": outcomes.CRIME_FANOUT_PROFILE_SQL,
    "resolution_rate_by_district": outcomes.RESOLUTION_RATE_BY_DISTRICT_SQL,
    "outcomes_by_force_month": outcomes.OUTCOMES_BY_FORCE_MONTH_SQL,
    "latest_outcome_per_crime": outcomes.LATEST_OUTCOME_PER_CRIME_SQL,
    "outcome_lag_by_crime_type": outcomes.OUTCOME_LAG_BY_CRIME_TYPE_SQL,
    "validate_street_rows": quality.VALIDATE_STREET_ROWS_SQL,
    "validate_outcome_rows": quality.VALIDATE_OUTCOME_ROWS_SQL,
    "exact_duplicate_rows": quality.EXACT_DUPLICATE_ROWS_SQL,
    "conflicting_crime_reports": quality.CONFLICTING_CRIME_REPORTS_SQL,
    "crime_type_variants": quality.CRIME_TYPE_VARIANTS_SQL,
    "district_name_variants": quality.DISTRICT_NAME_VARIANTS_SQL,
    "late_filed_reports": quality.LATE_FILED_REPORTS_SQL,
    "cross_border_reports": quality.CROSS_BORDER_REPORTS_SQL,
    "reports_far_from_force_centre": quality.REPORTS_FAR_FROM_FORCE_CENTRE_SQL,
    "missing_monthly_files": quality.MISSING_MONTHLY_FILES_SQL,
    "grid_cell_counts": spatial.GRID_CELL_COUNTS_SQL,
    "crimes_near_point": spatial.CRIMES_NEAR_POINT_SQL,
    "near_repeat_pairs": spatial.NEAR_REPEAT_PAIRS_SQL,
    "get_crimes_by_district": reports.GET_CRIMES_BY_DISTRICT_SQL,
    "get_crimes_by_crime_type": kpis.CRIMES_BY_CRIME_TYPE_SQL,
    "get_different_crimes": kpis.DIFFERENT_CRIMES_SQL,
    "paged_base_rows": reports.PAGED_BASE_ROWS_SQL,
    "write_parquet_overwrite": base.BASE_TABLE_SQL,
    "scan_parquet_typed": base.BASE_TABLE_SQL,
    "store_base_by_district": base.BASE_TABLE_SQL,
    "merge_late_outcomes": base.BASE_TABLE_SQL,
    "lsoa_hotspots": spatial.LSOA_HOTSPOTS_SQL,
    "repeat_locations": spatial.REPEAT_LOCATIONS_SQL,
    "publish_crime_tables": publish.PUBLISH_CRIME_TABLES_SQL,
    "outcome_lag_by_district": outcomes.OUTCOME_LAG_BY_DISTRICT_SQL,
    "crimes_by_lsoa_month": spatial.CRIMES_BY_LSOA_MONTH_SQL,
    "withdraw_published_month": revisions.BASE_WITHOUT_JUNE_2019_SQL,
    "publish_change_feed": revisions.CHANGES_OF_SEPTEMBER_2019_SQL,
    "reconcile_input_files": reconcile.RECONCILE_INPUT_FILES_SQL,
    "publish_crime_register": register.CRIME_REGISTER_SQL,
    "anonymous_area_counts": release.ANONYMOUS_AREA_COUNTS_SQL,
    "case_backlog_by_month": cases.CASE_BACKLOG_BY_MONTH_SQL,
    "time_to_outcome_curve": cases.TIME_TO_OUTCOME_CURVE_SQL,
    "outcome_transitions": cases.OUTCOME_TRANSITIONS_SQL,
    "crime_status_history": cases.CRIME_STATUS_HISTORY_SQL,
    "crime_case_documents": cases.CRIME_CASE_DOCUMENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name):
    df = getattr(catalog, name)(spark, data_dir)
    assert_same_multiset(df, data_dir, CASES[name], places=6)


def test_latest_report_keys(spark, data_dir):
    df = catalog.latest_report_per_crime(spark, data_dir).select("crimeId", "fileMonth", "lastOutcomeCategory")
    assert_same_multiset(df, data_dir, quality.LATEST_REPORT_PER_CRIME_SQL)


def test_exported_json_parses_back_to_base(spark, data_dir):
    from crimelens.plans.reports import parse_base_json

    lines = catalog.export_base_json(spark, data_dir)
    assert_same_multiset(parse_base_json(lines), data_dir, base.BASE_TABLE_SQL)


def test_latest_report_rows_exist(spark, data_dir):
    # The kept row must be a real street row of that id with the chosen file month and status.
    df = catalog.latest_report_per_crime(spark, data_dir).select(
        "crimeId", "fileMonth", "month", "crimeType", "lastOutcomeCategory", "sourceFile"
    )
    sql = """
    SELECT DISTINCT k.crimeId, k.fileMonth, s.month, s.crimeType, s.lastOutcomeCategory, s.sourceFile
    FROM ({keys}) k JOIN street_reports s
      ON s.crimeId = k.crimeId AND split_part(s.sourceFile, '/', 1) = k.fileMonth
     AND s.lastOutcomeCategory IS NOT DISTINCT FROM k.lastOutcomeCategory
    """.format(keys=quality.LATEST_REPORT_PER_CRIME_SQL)
    from tests.helpers import rows_of, sql_rows

    got = rows_of(df)
    allowed = sql_rows(data_dir, sql)
    assert sum(got.values()) == len({k[0] for k in allowed})
    assert not (set(got) - set(allowed))
