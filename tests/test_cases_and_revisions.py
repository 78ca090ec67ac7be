"""Courses of single crimes and revisions of published tables, with rows counted by hand.

All ids, places and dates are made up for the test.
"""

from __future__ import annotations

from collections import Counter

import pytest

from crimelens.operators import base, cases, kpis, release
from crimelens.plans import publish, reconcile, register, revisions
from crimelens.schemas import OUTCOMES_TABLE_SCHEMA, STREET_TABLE_SCHEMA
from crimelens.session import work_folder
from crimelens.sources import tables as source_tables
from crimelens.sources.stored_tables import read_table


def street_table(spark, rows):
    """``(id, month, force, area, type, status, file month)`` as full street rows."""
    full = [(i, m, f, f, 0.5, 51.0, "Quay", a, a, t, s, None, f"{d}/{d}-{f}-street.csv") for i, m, f, a, t, s, d in rows]
    return spark.createDataFrame(full, STREET_TABLE_SCHEMA)


def outcome_table(spark, rows):
    """``(id, month, outcome, file month)`` as full outcome rows."""
    full = [(i, m, "kent", "kent", None, None, None, None, None, o, f"{d}/{d}-kent-outcomes.csv") for i, m, o, d in rows]
    return spark.createDataFrame(full, OUTCOMES_TABLE_SCHEMA)


@pytest.fixture(scope="module")
def tables(spark):
    street = [
        ("a", "2019-05", "kent", "E1", "Drugs", "Open", "2019-05"),
        ("a", "2019-05", "kent", "E1", "Drugs", "In court", "2019-06"),
        ("b", "2019-05", "kent", "E1", "Drugs", "Open", "2019-05"),
        ("c", "2019-06", "devon", "E2", " Drugs", None, "2019-06"),
        ("d", "2019-09", "kent", "E1", None, None, "2019-09"),
        (None, "2019-05", "kent", "E1", "Nuisance", None, "2019-05"),
        ("", "2019-05", "kent", "E1", "Nuisance", None, "2019-05"),
    ]
    outcomes = [
        ("b", "2019-06", "Fined", "2019-06"),
        ("b", "2019-06", "Fined", "2019-06"),
        ("b", "2019-08", "Appeal", "2019-08"),
        ("c", "2019-09", None, "2019-09"),
        ("a", "2019-04", "Warned", "2019-07"),
        ("z", "2019-05", "Fined", "2019-05"),
        (None, "2019-05", "Fined", "2019-05"),
    ]
    return street_table(spark, street), outcome_table(spark, outcomes)


def published(spark, tables):
    paths = publish.PublishedPaths.under(work_folder(spark, "published"))
    publish.publish_crime_tables(spark, *tables, paths)
    return paths


def content(spark, paths):
    return {name: Counter(map(tuple, read_table(spark, path).collect())) for name, path in vars(paths).items()}


def test_withdrawing_a_month_leaves_the_tables_of_the_other_files(spark, tables):
    street, outcomes = tables
    others = tuple(t.where("sourceFile not like '2019-06/%'") for t in tables)
    first, second, third = (publish.PublishedPaths.under(work_folder(spark, "corrected")) for _ in range(3))
    rows = revisions.withdraw_month(spark, published(spark, tables), first, street, outcomes, "2019-06")
    got = Counter((r.crimeId, r.lastOutcome) for r in rows.collect())
    # c was reported in the withdrawn month only; a and b keep what other months say.
    assert got == Counter({("a", "Warned"): 1, ("b", "Appeal"): 1, ("d", None): 1})
    assert content(spark, first) == content(spark, published(spark, others))
    revisions.withdraw_month(spark, first, second, street, outcomes, "2019-06")
    assert content(spark, second) == content(spark, first)
    revisions.withdraw_month(spark, first, third, *others, "2018-01")
    assert content(spark, third) == content(spark, first)


def test_change_feed_turns_the_old_version_into_the_new_one(spark, tables):
    feed = revisions.change_feed(*tables, new_month="2019-08")
    got = {(r.crimeId, r.lastOutcome): (r.previousCopies, r.currentCopies) for r in feed.collect()}
    # The outcome of c has no text, so its row stays the same and is not told.
    assert got == {("b", "Appeal"): (0, 1), ("d", None): (0, 1)}
    old = base.build_base_table(*(t.where("sourceFile < '2019-08'") for t in tables))
    new = Counter(map(tuple, base.build_base_table(*tables).collect()))
    assert Counter(map(tuple, revisions.apply_change_feed(old, feed).collect())) == new
    # A report without outcomes changes its row when the first one comes.
    feed = revisions.change_feed(*tables, new_month="2019-06")
    old = base.build_base_table(*(t.where("sourceFile < '2019-06'") for t in tables))
    assert Counter(map(tuple, revisions.apply_change_feed(old, feed).collect())) == new
    assert {(r.previousCopies, r.currentCopies) for r in feed.where("crimeId = 'b' and lastOutcome = 'Open'").collect()} == {(1, 0)}


def test_counts_are_released_in_the_finest_safe_detail(spark):
    rows = [(f"big{k}", "kent", "E1") for k in range(5)] + [("big0", "kent", "E1")]
    # Neither area reaches five crimes, the force does; the last two places do only together.
    rows += [(f"x{k}", "kent", "E2") for k in range(3)] + [(f"y{k}", "kent", None) for k in range(2)]
    rows += [(f"v{k}", "devon", "E4") for k in range(4)] + [("w", None, "E5"), ("", "kent", "E1"), (None, "kent", "E1")]
    street = street_table(spark, [(i, "2019-05", f, a, "Drugs", None, "2019-05") for i, f, a in rows])
    alone = street_table(spark, [(f"u{k}", None, "kent", "E1", "Robbery", None, "2019-05") for k in range(4)])
    got = Counter(map(tuple, release.anonymous_area_counts(street.union(alone), k=5).collect()))
    assert got == Counter(
        [("area", "E1", "2019-05", "Drugs", 5), ("force", "kent", "2019-05", "Drugs", 5), ("all", None, "2019-05", "Drugs", 5)]
    )


def test_outcome_curve_counts_crimes_only_while_they_are_watched(tables):
    curve = {(r.crimeType, r.months): (r.atRisk, r.resolved, r.share) for r in cases.time_to_outcome_curve(*tables).collect()}
    # a is answered before its report, b after one month, c after three; d has just been reported.
    assert curve == {
        ("Drugs", 0): (2, 1, 0.5),
        ("Drugs", 1): (1, 1, 1.0),
        (" Drugs", 0): (1, 0, 0.0),
        (" Drugs", 1): (1, 0, 0.0),
        (" Drugs", 2): (1, 0, 0.0),
        (" Drugs", 3): (1, 1, 1.0),
        (None, 0): (1, 0, 0.0),
    }


def test_backlog_is_a_running_stock(tables):
    rows = cases.case_backlog_by_month(*tables).orderBy("districtName", "month").collect()
    assert len(rows) == 30
    kent = {r.month: (r.opened, r.resolved, r.backlog) for r in rows if r.districtName == "kent" and r.month >= "2019-04"}
    assert kent == {
        "2019-04": (0, 0, 0), "2019-05": (2, 1, 1), "2019-06": (0, 1, 0), "2019-07": (0, 0, 0), "2019-08": (0, 0, 0), "2019-09": (1, 0, 1),
    }
    devon = [r.backlog for r in rows if r.districtName == "devon"]
    assert devon == [0] * 11 + [1, 1, 1, 0]


def test_case_documents_are_in_time_order_with_nulls_first(tables):
    found = {r.crimeId: r for r in cases.crime_case_documents(*tables).collect()}
    assert set(found) == {"a", "b", "c", "d"}
    assert [tuple(r) for r in found["a"].reports] == [
        ("2019-05", "2019-05", "kent", "Quay", "Drugs", "Open"), ("2019-06", "2019-05", "kent", "Quay", "Drugs", "In court")
    ]
    assert [r.outcomeType for r in found["b"].outcomes] == ["Fined", "Fined", "Appeal"]
    assert found["d"].outcomes == []


def test_transitions_start_at_the_report_and_end_where_cases_stop(tables):
    got = {(r.fromOutcome, r.toOutcome): (r.crimes, r.share) for r in cases.outcome_transitions(*tables).collect()}
    assert got == {
        (None, "Fined"): (1, 0.25), (None, "Warned"): (1, 0.25), (None, None): (2, 0.5),
        ("Fined", "Appeal"): (1, 1.0), ("Appeal", None): (1, 1.0), ("Warned", None): (1, 1.0),
    }


def test_status_periods_neither_overlap_nor_leave_gaps(tables):
    got = sorted(tuple(r) for r in cases.crime_status_history(*tables).collect() if r.crimeId == "a")
    assert got == [
        ("a", "2019-05", "2019-06", ["Open"]), ("a", "2019-06", "2019-07", ["In court"]), ("a", "2019-07", None, ["Warned"])
    ]
    assert {r.crimeId for r in cases.crime_status_history(*tables).collect()} == {"a", "b"}


def test_every_input_row_is_accounted_for(spark, tables):
    paths = published(spark, tables)
    files = {r.sourceFile: tuple(r)[2:] for r in reconcile.reconcile_input_files(spark, *tables, paths.base).collect()}
    # rows, without id, matched, unmatched, base rows
    assert files["2019-05/2019-05-kent-street.csv"] == (4, 2, 2, 0, 4)
    assert files["2019-05/2019-05-kent-outcomes.csv"] == (2, 1, 0, 1, 0)
    assert files["2019-07/2019-07-kent-outcomes.csv"] == (1, 0, 1, 0, 2)
    fewer = tables[0].where("crimeId != 'b'")
    with pytest.raises(reconcile.ReconciliationError, match="account for"):
        reconcile.reconcile_input_files(spark, fewer, tables[1], paths.base)


def test_register_has_one_row_per_crime(spark, tables):
    paths = publish.PublishedPaths.under(work_folder(spark, "register"))
    got = {r.crimeId: (r.districtName, r.crimeType, r.lastOutcome) for r in register.publish_crime_register(spark, *tables, paths).collect()}
    assert got == {"a": ("kent", "drugs", "Warned"), "b": ("kent", "drugs", "Appeal"), "c": ("devon", "drugs", None), "d": ("kent", None, None)}
    counts = {r["crimeType"]: r["count"] for r in read_table(spark, paths.crimes_by_crime_type).collect()}
    assert counts == {"drugs": 3, None: 1}


def test_jobs_on_empty_tables(spark, tables):
    empty = tuple(t.limit(0) for t in tables)
    jobs = [cases.case_backlog_by_month, cases.time_to_outcome_curve, cases.outcome_transitions, cases.crime_status_history]
    assert [job(*empty).count() for job in [*jobs, cases.crime_case_documents]] == [0] * 5
    assert release.anonymous_area_counts(empty[0]).count() == 0
    assert kpis.different_crimes(empty[0]).count() == 0


def test_change_feed_reads_the_reports_once_for_both_versions(spark, small_dir):
    street, outcomes = source_tables.street_reports(spark, small_dir), source_tables.crime_outcomes(spark, small_dir)
    plan = revisions.change_feed(street, outcomes, new_month="2019-09")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lastOutcomeCategory#") and len([line for line in plan.splitlines() if "Relation" in line and "LSOAname" in line]) == 2
