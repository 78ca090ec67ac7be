"""The month-by-month merge of the stored base table."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from crimelens.functions.columns import file_month
from crimelens.operators import base
from crimelens.plans import merge
from crimelens.schemas import VALID_MONTHS
from crimelens.sources import tables


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_each_month_equals_a_rebuild_and_reruns_change_nothing(spark, small_dir):
    street, outcomes = tables.street_reports(spark, small_dir), tables.crime_outcomes(spark, small_dir)
    growing = merge.GrowingBase(tempfile.mkdtemp(prefix="crimelens-merge-"))
    months = VALID_MONTHS[:4]
    previous = None
    for month in months:
        in_month = file_month("sourceFile") == F.lit(month)
        upto = file_month("sourceFile") <= F.lit(month)
        merged = growing.add(street.where(in_month), outcomes.where(in_month), month, previous)
        expected = _rows(base.build_base_table(street.where(upto), outcomes.where(upto)))
        assert _rows(merged) == expected
        # Processing the same month again leaves the table unchanged.
        again = growing.add(street.where(in_month), outcomes.where(in_month), month, previous)
        assert _rows(again) == expected
        previous = month


def test_outcomes_before_after_and_with_their_report(spark):
    """Made-up months: an outcome that waits for its report, one that comes late, a report that appears again."""
    place = "2018-0{0}/2018-0{0}-kent-street.csv"
    street = "crimeId string, latitude double, longitude double, crimeType string, lastOutcomeCategory string, sourceFile string"
    months = {
        "2018-07": ([("a", "open"), ("b", None), (None, "x"), ("", "x")], [("c", "charged"), ("b", None)]),
        "2018-08": ([("c", "open"), ("a", "again")], [("d", "lost")]),
        "2018-09": ([], [("a", "fined"), ("a", "fined"), ("c", "freed")]),
    }
    after = [
        {("a", "open"): 1, ("b", None): 1},
        {("a", "open"): 1, ("b", None): 1, ("c", "charged"): 1, ("a", "again"): 1},
        {("b", None): 1, ("c", "charged"): 1, ("c", "freed"): 1, ("a", "fined"): 4},
    ]
    growing, previous = merge.GrowingBase(tempfile.mkdtemp(prefix="crimelens-merge-")), None
    for (month, (reports, told)), want in zip(months.items(), after, strict=True):
        rows = [(i, 51.0, 1.0, "theft", last, place.format(month[-1])) for i, last in reports]
        merged = growing.add(
            spark.createDataFrame(rows, street), spark.createDataFrame(told, "crimeId string, outcomeType string"), month, previous
        )
        assert _rows(merged.select("crimeId", "lastOutcome")) == want
        previous = month
    # Earlier states can still be read.
    assert _rows(growing.read(spark, "2018-08").select("crimeId", "lastOutcome")) == after[1]


def test_stored_steps_are_joined_without_sending_them_again(spark):
    street = "crimeId string, latitude double, longitude double, crimeType string, lastOutcomeCategory string, sourceFile string"
    reports = spark.createDataFrame([("a", 51.0, 1.0, "theft", "open", "2018-07/2018-07-kent-street.csv")], street)
    told = spark.createDataFrame([("b", "lost")], "crimeId string, outcomeType string")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        merged = merge.GrowingBase(tempfile.mkdtemp(prefix="crimelens-merge-"), buckets=2).add(reports, told, "2018-07", None)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "Join" in plan and "Exchange" not in plan
    assert merged.count() == 1
