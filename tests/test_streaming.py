"""Streaming jobs over small made-up monthly files, including a restart.

Files are written one month at a time into an incoming folder with
increasing modification times, which is the order the file source takes
them in. All ids, places and names are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from crimelens.operators.base import build_base_table
from crimelens.plans import revisions
from crimelens.schemas import BASE_SCHEMA, OUTCOMES_TABLE_SCHEMA, STREET_TABLE_SCHEMA
from crimelens.streaming import jobs
from crimelens.streaming.waiting import WaitingRows


def _street(cid, month, district, ctype="Drugs", status="Open", file_month=None):
    fm = file_month or month
    return (cid, month, "F", "F", 0.5, 51.0, "Loc", "L", "N", ctype, status, None,
            f"{fm}/{fm}-{district}-street.csv")


def _outcome(cid, month, otype):
    return (cid, month, "F", "F", None, None, None, None, None, otype, f"{month}/{month}-x-outcomes.csv")


class Incoming:
    def __init__(self, spark, schema):
        self.spark = spark
        self.schema = schema
        self.root = tempfile.mkdtemp(prefix="crimelens-incoming-")
        self.folder = os.path.join(self.root, "incoming")
        os.makedirs(self.folder)
        self.count = 0

    def land(self, rows, tag):
        out = os.path.join(self.root, f"write-{tag}")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(out)
        for name in sorted(os.listdir(out)):
            if name.startswith("part-"):
                self.count += 1
                target = os.path.join(self.folder, f"{tag}-{name}")
                os.rename(os.path.join(out, name), target)
                os.utime(target, (1_600_000_000 + self.count * 60, 1_600_000_000 + self.count * 60))

    def stream(self, files=1):
        return self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", files).parquet(self.folder)


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="crimelens-stream-")
    return lambda name: os.path.join(root, name)


def test_running_counts_survive_a_restart(spark, folders):
    street = Incoming(spark, STREET_TABLE_SCHEMA)
    street.land([_street("a", "2018-07", "kent"), _street("b", "2018-07", "kent"), _street(None, "2018-07", "kent")], "m1")
    out, checkpoint = folders("counts"), folders("checkpoint")
    jobs.stream_counts_by_district_type(street.stream(), out, checkpoint).awaitTermination()
    street.land([_street("c", "2018-08", "kent"), _street("d", "2018-08", "isle-of-x", "Burglary")], "m2")
    jobs.stream_counts_by_district_type(street.stream(), out, checkpoint).awaitTermination()
    got = {(r["districtName"], r["crimeType"]): r["rows"] for r in jobs.read_keyed_table(spark, out, ["districtName", "crimeType"]).collect()}
    assert got == {("kent", "Drugs"): 3, ("isle of x", "Burglary"): 1}


def test_dedup_keeps_each_distinct_row_once(spark, folders):
    street = Incoming(spark, STREET_TABLE_SCHEMA)
    row = _street("a", "2018-07", "kent")
    street.land([row, row], "m1")
    street.land([row, _street("a", "2018-07", "kent", status="Closed")], "m2")
    out = folders("dedup")
    jobs.stream_dedup_street_rows(street.stream(), out, folders("checkpoint")).awaitTermination()
    got = Counter(r["lastOutcomeCategory"] for r in spark.read.parquet(out).collect())
    assert got == Counter({"Open": 1, "Closed": 1})


def test_dedup_looks_each_row_up_once(spark, folders):
    street = Incoming(spark, STREET_TABLE_SCHEMA)
    street.land([_street(f"{n}", "2018-07", "kent") for n in range(100)], "m1")
    query = jobs.stream_dedup_street_rows(street.stream(), folders("dedup"), folders("checkpoint"))
    query.awaitTermination()
    (state,) = next(p for p in query.recentProgress if p["numInputRows"])["stateOperators"]
    assert state["customMetrics"]["rocksdbGetCount"] == 100


def test_stream_join_waits_for_late_outcomes(spark, folders):
    street = Incoming(spark, STREET_TABLE_SCHEMA)
    outcomes = Incoming(spark, OUTCOMES_TABLE_SCHEMA)
    street.land([_street("a", "2018-07", "kent"), _street("b", "2018-07", "kent")], "m1")
    outcomes.land([_outcome("zz", "2018-07", "Fined")], "m1")
    street.land([_street("c", "2018-08", "kent")], "m2")
    outcomes.land([_outcome("a", "2018-08", "Charged"), _outcome("a", "2018-08", "Fined")], "m2")
    street.land([_street("d", "2019-01", "kent")], "m3")
    outcomes.land([_outcome("b", "2019-01", None)], "m3")
    # End-of-input rows: an empty id dated far ahead releases the unmatched reports.
    for n in (1, 2):
        street.land([_street("", "9999-12", "end")], f"end{n}")
        outcomes.land([("", "9999-12", None, None, None, None, None, None, None, None, "9999-12/end")], f"end{n}")
    out = folders("base")
    jobs.stream_base_rows(street.stream(), outcomes.stream(), out, folders("checkpoint")).awaitTermination()
    got = Counter((r["crimeId"], r["lastOutcome"]) for r in spark.read.schema(BASE_SCHEMA).parquet(out).collect())
    assert got == Counter({("a", "Charged"): 1, ("a", "Fined"): 1, ("b", "Open"): 1, ("c", "Open"): 1, ("d", "Open"): 1})


def test_ingest_keeps_only_the_columns_of_the_base_table(spark, folders, monkeypatch):
    from crimelens.streaming import ingest

    street, outcomes = Incoming(spark, STREET_TABLE_SCHEMA), Incoming(spark, OUTCOMES_TABLE_SCHEMA)
    street.land([_street("a", "2018-07", "kent"), _street(None, "2018-07", "kent")], "m1")
    outcomes.land([_outcome("a", "2018-07", "Fined"), _outcome("a", "2018-07", None)], "m1")
    columns, publish_batch = [], ingest.publish_batch

    def noted(spark, folders, batch, batch_id):
        columns.append(set(batch.columns))
        publish_batch(spark, folders, batch, batch_id)

    monkeypatch.setattr(ingest, "publish_batch", noted)
    to = ingest.IngestFolders(folders("published"))
    ingest.ingest_new_month_files(spark, street.stream(), outcomes.stream(), to, folders("checkpoint")).awaitTermination()
    needed = {"crimeId", "latitude", "longitude", "crimeType", "lastOutcomeCategory", "outcomeType", "sourceFile"}
    assert columns == [{"kind", *needed}]
    assert [tuple(r) for r in spark.read.parquet(to.published.crimes_by_district).collect()] == [("kent", 2)]


def test_set_aside_reads_files_that_come_in_time_once(spark, folders, monkeypatch):
    street = Incoming(spark, STREET_TABLE_SCHEMA)
    street.land([_street("a", "2018-11", "kent"), _street(None, "2018-12", "kent")], "m1")
    street.land([_street("b", "2018-10", "kent"), _street("c", "2016-01", "kent"), _street("c", "2016-01", "kent")], "m2")
    street.land([_street("d", "2018-11", "kent", file_month="misc")], "m3")
    street.land([_street("e", "2018-11", "kent")], "m4")
    plans, upsert = {}, jobs.upsert_batch

    def noted(rows, batch_id, path):
        if path.endswith("/rows"):
            plans[batch_id] = rows._jdf.queryExecution().optimizedPlan().toString()
        upsert(rows, batch_id, path)

    monkeypatch.setattr(jobs, "upsert_batch", noted)
    aside = folders("aside")
    jobs.stream_set_aside(street.stream(), aside, folders("checkpoint")).awaitTermination()
    assert Counter(r.crimeId for r in jobs.read_set_aside(spark, aside, street.schema).collect()) == {"c": 2, "d": 1}
    assert [n for n in sorted(plans) if "LocalRelation <empty>" not in plans[n]] == [1, 2]


def test_stream_join_loses_no_late_or_undated_file(spark, folders):
    street = Incoming(spark, STREET_TABLE_SCHEMA)
    outcomes = Incoming(spark, OUTCOMES_TABLE_SCHEMA)
    street.land([_street("a", "2018-11", "kent")], "m1")
    outcomes.land([_outcome("b", "2018-11", "Fined")], "m1")
    # Files that land after newer ones: within the horizon, far beyond it, and from a folder that is no month.
    street.land([_street("b", "2018-08", "kent")], "m2")
    outcomes.land([_outcome("zz", "2018-12", "Fined")], "m2")
    street.land([_street("c", "2018-12", "kent"), _street("c", "2016-01", "kent"), _street("d", "2015-01", "kent", file_month="misc")], "m3")
    outcomes.land([_outcome("c", "2016-02", "Warned")], "m3")
    asides = []
    for n, (landing, name) in enumerate([(street, "street"), (outcomes, "outcomes")]):
        asides.append(folders(name))
        jobs.stream_set_aside(landing.stream(), asides[n], folders(f"{name}-checkpoint")).awaitTermination()
    everything = [spark.read.schema(i.schema).parquet(i.folder) for i in (street, outcomes)]
    want = Counter(map(tuple, build_base_table(*everything).collect()))
    out, checkpoint = folders("base"), folders("checkpoint")
    for n in (1, 2):
        street.land([_street("", "9999-12", "end")], f"end{n}")
        outcomes.land([("", "9999-12", None, None, None, None, None, None, None, None, "9999-12/end")], f"end{n}")
        jobs.stream_base_rows(street.stream(), outcomes.stream(), out, checkpoint).awaitTermination()
    streamed = spark.read.schema(BASE_SCHEMA).parquet(out)
    assert {"a", "b"} <= {r.crimeId for r in streamed.collect()}
    aside = [jobs.read_set_aside(spark, path, i.schema) for path, i in zip(asides, (street, outcomes))]
    assert {r.crimeId for r in aside[0].collect()} == {"c", "d"}
    whole = revisions.rebuild_crimes(streamed, revisions.mentioned_ids(*aside), *everything)
    assert Counter(map(tuple, whole.collect())) == want


def test_stream_join_keeps_its_rows_in_tables_not_in_operator_state(spark, folders):
    street = Incoming(spark, STREET_TABLE_SCHEMA)
    outcomes = Incoming(spark, OUTCOMES_TABLE_SCHEMA)
    street.land([_street("a", "2018-07", "kent")], "m1")
    outcomes.land([_outcome("a", "2018-07", "Fined")], "m1")
    query = jobs.stream_base_rows(street.stream(), outcomes.stream(), folders("base"), folders("checkpoint"))
    query.awaitTermination()
    assert all(not p["stateOperators"] for p in query.recentProgress)


def test_waiting_rows_are_released_once_and_again_when_a_batch_is_repeated(spark, folders):
    waiting = WaitingRows(folders("waiting"))
    schema = (
        "kind string, crimeId string, districtName string, latitude double, longitude double, crimeType string, "
        "lastOutcomeCategory string, outcomeType string, day int"
    )

    def add(batch_id, *rows):
        batch = spark.createDataFrame(
            [(kind, cid, "kent", 51.0, 0.5, "Drugs", "Open", told, day) for kind, cid, told, day in rows], schema
        )
        return Counter((r.crimeId, r.lastOutcome) for r in waiting.add(batch, batch_id, 10).collect())

    assert add(0, ("street", "a", None, 100), ("street", "b", None, 100), ("outcome", "a", "Fined", 100)) == {("a", "Fined"): 1}
    # The same outcome twice, for a report within ten days and for one that is older.
    late = [("outcome", "b", "Warned", 110), ("outcome", "b", "Warned", 110), ("outcome", "a", "Charged", 111)]
    assert add(1, *late) == {("b", "Warned"): 2}
    assert add(1, *late) == {("b", "Warned"): 2}
    assert add(2, ("street", "c", None, 115), ("outcome", "", None, 200), ("street", "", None, 200)) == {}
    for _ in range(2):
        assert add(3, ("outcome", "c", "Too late", 120)) == {("c", "Open"): 1}
    assert add(4, ("outcome", "", None, 300)) == {}


def test_monthly_counts_divert_late_rows(spark, folders):
    street = Incoming(spark, STREET_TABLE_SCHEMA)
    street.land(
        [
            _street("a", "2018-09", "kent"),
            _street("b", "2018-07", "kent", file_month="2018-09"),
            _street("c", "2018-07", "kent", file_month="2018-11"),
            _street("d", "2018-06", "kent", file_month="2018-06"),
        ],
        "m1",
    )
    out, late = folders("monthly"), folders("late")
    jobs.stream_monthly_type_counts(street.stream(), out, late, folders("checkpoint")).awaitTermination()
    got = {(r["month"], r["crimeType"]): r["rows"] for r in jobs.read_keyed_table(spark, out, ["month", "crimeType"]).collect()}
    assert got == {("2018-09", "Drugs"): 1, ("2018-07", "Drugs"): 1}
    assert [r["crimeId"] for r in spark.read.parquet(late).collect()] == ["c"]


def test_monthly_counts_take_old_files_that_land_last(spark, folders):
    street = Incoming(spark, STREET_TABLE_SCHEMA)
    out, late, checkpoint = folders("monthly"), folders("late"), folders("checkpoint")
    for k, month in enumerate(["2018-08", "2019-04", "2019-06", "2018-08"]):
        street.land([_street(f"r{k}", month, "kent")], f"m{k}")
        jobs.stream_monthly_type_counts(street.stream(), out, late, checkpoint).awaitTermination()
    got = {r["month"]: r["rows"] for r in jobs.read_keyed_table(spark, out, ["month", "crimeType"]).collect()}
    assert got == {"2018-08": 2, "2019-04": 1, "2019-06": 1}


def test_continuous_publish_resumes_after_a_stop(spark, folders):
    from crimelens.plans import reports
    from crimelens.plans.publish import PublishedPaths
    from crimelens.schemas import CRIMES_BY_DISTRICT_SCHEMA
    from crimelens.sources.stored_tables import read_table
    from crimelens.streaming import ingest

    street = Incoming(spark, STREET_TABLE_SCHEMA)
    outcomes = Incoming(spark, OUTCOMES_TABLE_SCHEMA)
    published = ingest.IngestFolders(folders("published"))
    checkpoint = folders("checkpoint")

    def run():
        ingest.ingest_new_month_files(spark, street.stream(), outcomes.stream(), published, checkpoint).awaitTermination()

    street.land([_street("a", "2018-07", "kent"), _street("b", "2018-07", "isle-of-x")], "m1")
    outcomes.land([_outcome("a", "2018-07", "Fined")], "m1")
    run()
    # A late outcome for an earlier report, a new report and a re-issued one.
    street.land([_street("c", "2018-08", "kent"), _street("b", "2018-07", "isle-of-x", file_month="2018-08")], "m2")
    outcomes.land([_outcome("a", "2018-08", "Charged"), _outcome("b", "2018-08", "Warned")], "m2")
    run()
    got = {r["districtName"]: r["count"] for r in read_table(spark, published.published.crimes_by_district, CRIMES_BY_DISTRICT_SCHEMA).collect()}
    assert got == {"kent": 3, "isle of x": 2}
    # The published folder holds one version of the base table.
    rows = reports.get_data(spark, PublishedPaths.under(published.root).base, 100).collect()
    assert Counter((r["crimeId"], r["lastOutcome"]) for r in rows) == Counter(
        {("a", "Fined"): 1, ("a", "Charged"): 1, ("b", "Warned"): 2, ("c", "Open"): 1}
    )
