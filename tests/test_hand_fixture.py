"""A small hand-written set of monthly CSV files and the tables expected from it.

All rows, ids and file names below are made up for the test. They cover
fan-out, the outcome fallback, id-less rows, orphan outcomes, repeated
reports, null types and ties in the rankings.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crimelens.operators import base, kpis
from crimelens.plans import publish, reports
from crimelens.schemas import BASE_COLUMNS, BASE_SCHEMA
from crimelens.session import work_folder
from crimelens.sources.csv_files import read_outcomes_csv, read_street_csv, with_source_file
from crimelens.sources.stored_tables import TableNotFoundError, read_table

STREET_HEADER = "Id,Month,By,Within,Lon,Lat,Location,Code,Name,Type,Last outcome,Context\n"
OUTCOME_HEADER = "Id,Month,By,Within,Lon,Lat,Location,Code,Name,Outcome\n"

STREET_FILES = {
    "2018-07-avon-and-somerset-street.csv": (
        'a1,2018-07,F1,F1,-2.5,51.25,"High St, north",L1,Area 1,Burglary,Open,\n'
        "a2,2018-07,F1,F1,-2.75,51.5,Mill Rd,L1,Area 1,Burglary,Open,\n"
        "a3,2018-07,F1,F1,,,No location,,,Drugs,Open,\n"
        ",2018-07,F1,F1,-2.5,51.25,Park,L1,Area 1,Nuisance,,\n"
    ),
    "2018-08-kent-street.csv": (
        "k1,2018-08,F2,F2,0.5,51.0,Quay,L2,Area 2,Robbery,In court,\n"
        "k2,2018-08,F2,F2,0.75,51.125,Pier,L2,Area 2,,,\n"
    ),
    "2018-08-city-of-london-street.csv": (
        "c1,2018-08,F3,F3,-0.125,51.5,Bank,L3,Area 3,Drugs,Open,\n"
        "c1,2018-08,F3,F3,-0.125,51.5,Bank,L3,Area 3,Drugs,Open,\n"
    ),
}

OUTCOME_FILES = {
    "2018-07-avon-and-somerset-outcomes.csv": (
        "a1,2018-07,F1,F1,,,,,,Charged\n"
        "a3,2018-07,F1,F1,-2.0,51.0,,,,Cautioned\n"
        ",2018-07,F1,F1,,,,,,Charged\n"
    ),
    "2018-08-kent-outcomes.csv": (
        "a1,2018-08,F2,F2,,,,,,Fined\n"
        "k1,2018-08,F2,F2,,,,,,\n"
        "c1,2018-08,F2,F2,,,,,,Warned\n"
        "z9,2018-08,F2,F2,,,,,,Charged\n"
    ),
}

EXPECTED_BASE = Counter(
    [
        ("a1", "avon and somerset", 51.25, -2.5, "Burglary", "Charged"),
        ("a1", "avon and somerset", 51.25, -2.5, "Burglary", "Fined"),
        ("a2", "avon and somerset", 51.5, -2.75, "Burglary", "Open"),
        ("a3", "avon and somerset", None, None, "Drugs", "Cautioned"),
        ("c1", "city of london", 51.5, -0.125, "Drugs", "Warned"),
        ("c1", "city of london", 51.5, -0.125, "Drugs", "Warned"),
        ("k1", "kent", 51.0, 0.5, "Robbery", "In court"),
        ("k2", "kent", 51.125, 0.75, None, None),
    ]
)


def _write(folder: str, files: dict[str, str], header: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(header + body)


@pytest.fixture(scope="module")
def fixture_dir():
    root = tempfile.mkdtemp(prefix="crimelens-fixture-")
    _write(f"{root}/street", STREET_FILES, STREET_HEADER)
    _write(f"{root}/outcomes", OUTCOME_FILES, OUTCOME_HEADER)
    return root


@pytest.fixture(scope="module")
def inputs(spark, fixture_dir):
    street = with_source_file(read_street_csv(spark, f"{fixture_dir}/street/*.csv"))
    outcomes = with_source_file(read_outcomes_csv(spark, f"{fixture_dir}/outcomes/*.csv"))
    return street, outcomes


def test_base_table(inputs):
    got = Counter(tuple(r) for r in base.build_base_table(*inputs).collect())
    assert got == EXPECTED_BASE


def test_kpis(inputs):
    by_district = {r["districtName"]: r["count"] for r in kpis.crimes_by_district(*inputs).collect()}
    assert by_district == {"avon and somerset": 4, "city of london": 2, "kent": 2}
    by_type = {r["crimeType"]: r["count"] for r in kpis.crimes_by_crime_type(*inputs).collect()}
    assert by_type == {"Burglary": 3, "Drugs": 3, "Robbery": 1, None: 1}
    types = {r["crimeType"] for r in kpis.different_crimes(inputs[0]).collect()}
    assert types == {"Burglary", "Drugs", "Robbery", None}


def test_ranking_order_and_ties(inputs):
    ranked = kpis.sort_by_count_desc(kpis.crimes_by_crime_type(*inputs), "crimeType")
    rows = [(r["crimeType"], r["count"], r["position"]) for r in ranked.orderBy("position").collect()]
    assert rows == [("Burglary", 3, 1), ("Drugs", 3, 2), ("Robbery", 1, 3), (None, 1, 4)]


def test_documents(inputs):
    street, outcomes = inputs
    docs = reports.kpi_result_documents(
        kpis.different_crimes(street),
        kpis.crimes_by_district(street, outcomes),
        kpis.crimes_by_crime_type(street, outcomes),
    )
    got = {r["document"]: json.loads(r["json"]) for r in docs.collect()}
    assert got["listOfCrimes"] == {"json": {"listOfCrimes": ["Burglary", "Drugs", "Robbery", None]}}
    assert got["crimesByDistrict"] == {
        "json": {
            "crimesByDistrict": [
                {"districtName": "avon and somerset", "count": 4},
                {"districtName": "city of london", "count": 2},
                {"districtName": "kent", "count": 2},
            ]
        }
    }
    assert got["crimesByCrimeType"] == {
        "json": {
            "crimesByCrimeType": [
                {"crimeType": "Burglary", "count": 3},
                {"crimeType": "Drugs", "count": 3},
                {"crimeType": "Robbery", "count": 1},
                {"crimeType": None, "count": 1},
            ]
        }
    }


def test_publish_read_endpoints_and_rerun(spark, inputs, fixture_dir):
    paths = publish.PublishedPaths.under(tempfile.mkdtemp(prefix="crimelens-published-"))
    counts = {r["tableName"]: r["rowCount"] for r in publish.publish_crime_tables(spark, *inputs, paths).collect()}
    assert counts == {"base": 8, "different_crimes": 4, "crimes_by_district": 3, "crimes_by_crime_type": 4}

    top2 = [r["districtName"] for r in reports.get_crimes_by_district(spark, paths.crimes_by_district, 2).collect()]
    assert top2 == ["avon and somerset", "city of london"]
    assert reports.get_crimes_by_district(spark, paths.crimes_by_district, 0).count() == 0
    assert reports.get_crimes_by_district(spark, paths.crimes_by_district, 99).count() == 3
    with pytest.raises(ValueError, match="numRows"):
        reports.get_data(spark, paths.base, -1)
    rows = reports.get_data(spark, paths.base, 5).collect()
    assert len(rows) == 5 and not (Counter(tuple(r) for r in rows) - EXPECTED_BASE)

    # A second publish from fewer files leaves nothing of the first.
    street, outcomes = inputs
    fewer = street.where(~F.col("sourceFile").contains("kent"))
    publish.publish_crime_tables(spark, fewer, outcomes, paths)
    districts = {r["districtName"] for r in read_table(spark, paths.crimes_by_district).collect()}
    assert districts == {"avon and somerset", "city of london"}


def test_missing_table_names_path(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="crimelens-empty-"), "nothing-here")
    with pytest.raises(TableNotFoundError, match="nothing-here"):
        read_table(spark, missing)


def test_json_round_trip(spark, inputs):
    folder = os.path.join(tempfile.mkdtemp(prefix="crimelens-json-"), "base")
    reports.export_json_lines(base.build_base_table(*inputs), folder)
    lines = reports.read_json_lines(spark, folder)
    for r in lines.collect():
        assert set(json.loads(r["json"])) == set(BASE_COLUMNS)
    back = Counter(tuple(r) for r in reports.parse_base_json(lines).collect())
    assert back == EXPECTED_BASE


def test_paging_is_stable(spark, inputs):
    path = work_folder(spark, "pages")
    reports.store_pages(base.build_base_table(*inputs), path)
    page = reports.read_page(spark, path, page=2, page_size=3)
    got = [(r["position"], r["crimeId"], r["lastOutcome"]) for r in page.orderBy("position").collect()]
    assert got == [(4, "a3", "Cautioned"), (5, "c1", "Warned"), (6, "c1", "Warned")]


def test_store_by_district_keeps_empty_name(spark, inputs):
    from pyspark.sql import Row

    extra = inputs[0].sparkSession.createDataFrame(
        [Row(crimeId="e1", districtName="", latitude=None, longitude=None, crimeType="X", lastOutcome=None)],
        base.build_base_table(*inputs).schema,
    )
    table = base.build_base_table(*inputs).unionByName(extra)
    folder = os.path.join(tempfile.mkdtemp(prefix="crimelens-bydistrict-"), "base")
    reports.store_base_by_district(table, folder)
    whole = Counter(tuple(r) for r in reports.read_base_by_district(spark, folder).collect())
    assert whole == EXPECTED_BASE + Counter([("e1", "", None, None, "X", None)])
    empty_only = reports.read_base_by_district(spark, folder, "").collect()
    assert [r["crimeId"] for r in empty_only] == ["e1"]
    kent = reports.read_base_by_district(spark, folder, "kent").collect()
    assert sorted(r["crimeId"] for r in kent) == ["k1", "k2"]


def test_last_page_holds_the_rest_and_later_ones_nothing(spark, inputs):
    path = work_folder(spark, "pages")
    reports.store_pages(base.build_base_table(*inputs), path)
    last = reports.read_page(spark, path, page=3, page_size=3).orderBy("position").collect()
    assert [(r["position"], r["crimeId"], r["lastOutcome"]) for r in last] == [(7, "k1", "In court"), (8, "k2", None)]
    assert reports.read_page(spark, path, page=4, page_size=3).count() == 0
    with pytest.raises(ValueError, match="page"):
        reports.read_page(spark, path, page=0, page_size=3)


def test_data_document_holds_the_rows_asked_for(spark, inputs):
    paths = publish.PublishedPaths.under(work_folder(spark, "published"))
    publish.publish_crime_tables(spark, *inputs, paths)

    def document(rows):
        row = reports.data_document(spark, paths.base, rows).first()
        return row["document"], json.loads(row["json"])

    assert document(0) == ("data", {"json": {"data": []}})
    name, found = document(5)
    objects = found["json"]["data"]
    assert name == "data" and len(objects) == 5 and all(set(o) == set(BASE_COLUMNS) for o in objects)
    whole = document(99)[1]["json"]["data"]
    assert Counter(tuple(o[c] for c in BASE_COLUMNS) for o in whole) == EXPECTED_BASE
    with pytest.raises(ValueError, match="numRows"):
        reports.data_document(spark, paths.base, -1)
    with pytest.raises(TableNotFoundError, match="not-stored"):
        reports.data_document(spark, f"{paths.base}-not-stored", 3)


def test_published_rankings_share_one_scan_of_the_base_table(spark, tmp_path, monkeypatch):
    rows = [("a", "kent", "Drugs"), ("b", "kent", None), ("b", "kent", None), ("c", "", "Drugs"), ("d", None, "Robbery")]
    counted = spark.createDataFrame([(i, d, 51.0, 0.5, kind, "Open") for i, d, kind in rows], BASE_SCHEMA)
    plans, write = {}, publish.write_table

    def noted(df, path):
        plans[path] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path)

    monkeypatch.setattr(publish, "write_table", noted)
    paths = publish.PublishedPaths.under(str(tmp_path))
    publish.store_with_kpis(spark, counted, paths)
    rankings = paths.crimes_by_district, paths.crimes_by_crime_type
    assert all("InMemoryTableScan" in plans[path] for path in rankings)
    by_district, by_type = ({tuple(r) for r in spark.read.parquet(path).collect()} for path in rankings)
    assert by_district == {("kent", 3), ("", 1), (None, 1)}
    assert by_type == {("Drugs", 2), (None, 2), ("Robbery", 1)}
    assert {r.crimeType for r in spark.read.parquet(paths.different_crimes).collect()} == {"Drugs", None, "Robbery"}
