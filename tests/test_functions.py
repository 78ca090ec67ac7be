"""Column functions: district names from file names, ids, months, distances."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crimelens.functions.columns import district_from_path, has_id, haversine_m, month_number

# File names and the district each one encodes.
DISTRICT_CASES = [
    ("2018-07-avon-and-somerset-street.csv", "avon and somerset"),
    ("2018-07/2018-07-carrow-and-lisle-street.csv", "carrow and lisle"),
    ("2019-09-kent-street.csv.gz", "kent"),
    ("2018-07-kent-outcomes.csv", "kent"),
    ("2018-07-kent-street-.csv", "kent"),
    ("2018-07-kent-stop-and-search.csv", "kent stop and"),
    ("2018-07-a--b-street.csv", "a  b"),
    ("2018-07-North%20Wales-street.csv", "North%20Wales"),
    ("2019-06/2019-06-Brackenmoor-street.csv", "Brackenmoor"),
    ("2019-09/2019-09-fenwick-and-dale-street (1).csv", "fenwick and dale"),
    ("2018-07-st.-helens-street.csv", ""),
    ("2018-07-street.csv", ""),
    ("street.csv", ""),
    ("", ""),
]


def test_district_from_path(spark):
    df = spark.createDataFrame([(p,) for p, _ in DISTRICT_CASES], "path string")
    got = [r[0] for r in df.select(district_from_path("path")).collect()]
    assert got == [d for _, d in DISTRICT_CASES]


def test_has_id(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("abc",)], "id string")
    assert [r[0] for r in df.select(has_id("id")).collect()] == [False, False, True, True]


def test_month_number_orders_months(spark):
    df = spark.createDataFrame([("2018-07",), ("2018-12",), ("2019-01",)], "m string")
    got = [r[0] for r in df.select(month_number("m")).collect()]
    assert got[1] - got[0] == 5 and got[2] - got[1] == 1


@pytest.mark.parametrize(
    "a,b,metres",
    [((51.49, -0.11), (51.49, -0.11), 0.0), ((0.0, 0.0), (0.0, 1.0), 2 * math.pi * 6371008.8 / 360)],
)
def test_haversine(spark, a, b, metres):
    df = spark.range(1).select(haversine_m(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])).alias("d"))
    assert df.first()["d"] == pytest.approx(metres, abs=1e-6)
