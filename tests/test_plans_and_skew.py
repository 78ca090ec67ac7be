"""Physical plans, hot keys and laws of the base join.

Plan checks read ``explain`` output: filters reach the Parquet scan, only the
needed columns are read, and no Python evaluation sits on the core path.
Skew checks build inputs with one very hot crime id (made up for the test).
"""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crimelens.operators import base, kpis, spatial
from crimelens.operators.ranking import with_positions
from crimelens.plans import reports
from crimelens.schemas import OUTCOMES_TABLE_SCHEMA, STREET_TABLE_SCHEMA
from crimelens.session import work_folder
from crimelens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushdown_and_pruning(spark, small_dir):
    street, outcomes = tables.street_reports(spark, small_dir), tables.crime_outcomes(spark, small_dir)
    plan = _plan(kpis.crimes_by_district(street, outcomes))
    assert "PushedFilters: [IsNotNull(crimeId), Not(EqualTo(crimeId,))]" in plan
    assert "ReadSchema: struct<crimeId:string,sourceFile:string>" in plan
    assert "ReadSchema: struct<crimeId:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_base_plan_has_no_python(spark, small_dir):
    street, outcomes = tables.street_reports(spark, small_dir), tables.crime_outcomes(spark, small_dir)
    plan = _plan(base.build_base_table(street, outcomes))
    assert "Python" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _street_rows(spark, rows):
    full = [
        (cid, "2018-07", "F", "F", lon, lat, "loc", "L", "N", ctype, cat, None, f"2018-07/2018-07-{d}-street.csv")
        for cid, d, lat, lon, ctype, cat in rows
    ]
    return spark.createDataFrame(full, STREET_TABLE_SCHEMA)


def _outcome_rows(spark, rows):
    full = [(cid, "2018-07", "F", "F", None, None, None, None, None, otype, "2018-07/x-outcomes.csv") for cid, otype in rows]
    return spark.createDataFrame(full, OUTCOMES_TABLE_SCHEMA)


def test_hot_id_is_unrolled_by_many_tasks(spark):
    # One made-up crime id with 25,000 identical outcomes and two reports.
    street = _street_rows(spark, [("hot", "kent", 51.0, 0.5, "Drugs", "Open")] * 2 + [("cold", "kent", 51.0, 0.5, "Drugs", "Open")])
    outcomes = _outcome_rows(spark, [("hot", "Fined")] * 25_000)
    table = base.build_base_table(street, outcomes)
    per_task = table.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sum(r["count"] for r in per_task) == 50_001
    # Chunks of 10,000 copies are dealt out: no single task unrolls the hot id.
    assert len(per_task) >= 3
    assert max(r["count"] for r in per_task) <= 2 * base.EXPAND_CHUNK
    counts = Counter((r["crimeId"], r["lastOutcome"]) for r in table.collect())
    assert counts == Counter({("hot", "Fined"): 50_000, ("cold", "kent"): 0}) + Counter({("cold", "Open"): 1})


def test_many_reports_of_one_hot_id_are_unrolled_by_many_tasks(spark):
    # 40 made-up reports of one crime id with 25,000 outcomes.
    street = _street_rows(spark, [("hot", "kent", 51.0, 0.5, "Drugs", "Open")] * 40)
    table = base.build_base_table(street, _outcome_rows(spark, [("hot", "Fined")] * 25_000))
    per_task = [r["count"] for r in table.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(per_task) == 1_000_000
    assert max(per_task) <= 250_000
    plan = _plan(table)
    assert "Union" not in plan and plan.count("FileScan") <= 2


def test_a_hot_id_brings_few_rows_to_the_count_join(spark):
    street = _street_rows(spark, [("hot", "kent", 51.0, 0.5, t, "Open") for t in ["Drugs", "Arson"] * 500])
    outcomes = _outcome_rows(spark, [("hot", "Fined")] * 3)
    rows = base.report_weights(street, outcomes, ["crimeType"]).collect()
    assert {(r["crimeType"], r["rows"]) for r in rows} == {("Drugs", 1500), ("Arson", 1500)} and len(rows) == 2


def test_outcomes_without_an_id_are_checked_by_many_tasks(spark):
    from crimelens.operators import quality

    street = _street_rows(spark, [("a", "kent", 51.0, 0.5, "Drugs", "Open")])
    rows = _outcome_rows(spark, [(None, f"made-up outcome {i}") for i in range(4000)] + [("a", "Fined"), ("", "Fined")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        checked = quality.validate_outcome_rows(rows, street)
        per_task = [r["count"] for r in checked.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        reasons = Counter(tuple(r["reasons"]) for r in checked.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(per_task) == 4002 and max(per_task) < 2000
    assert reasons == {("missing_id",): 4001, (): 1}


def test_expand_rows_indexes_copies(spark):
    df = spark.createDataFrame([("a", 3), ("b", 25_001), ("c", 0)], "k string, rows long")
    out = base.expand_rows(df, chunk=10_000, index_col="i")
    got = out.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("i").alias("d"), F.max("i").alias("m"))
    rows = {r["k"]: (r["n"], r["d"], r["m"]) for r in got.collect()}
    assert rows == {"a": (3, 3, 2), "b": (25_001, 25_001, 25_000)}


def test_positions_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 700).alias("v")).repartition(9)
    numbered = with_positions(df, [F.col("v").asc()]).toPandas().sort_values("position")
    assert numbered.position.tolist() == list(range(1, 5001))
    assert numbered.v.is_monotonic_increasing


def test_positions_of_a_large_wide_table(spark):
    df = spark.range(0, 1_000_000, numPartitions=7).select(F.xxhash64("id").alias("v"), F.repeat(F.lit("wide "), 20).alias("t"))
    found = with_positions(df, [F.col("v").asc()]).agg(
        F.count(F.lit(1)), F.countDistinct("position"), F.min("position"), F.max("position")
    )
    assert tuple(found.first()) == (1_000_000, 1_000_000, 1, 1_000_000)


def test_positions_leave_values_alone(spark):
    large = 2**60 + 1
    rows = [(large, float("nan"), None), (None, 0.5, "x"), (large + 1, None, "y")]
    df = spark.createDataFrame(rows, "n long, d double, t string")
    got = with_positions(df, [F.col("n").asc_nulls_last()]).orderBy("position").collect()
    assert [(r.position, r.n, r.t) for r in got] == [(1, large, None), (2, large + 1, "y"), (3, None, "x")]
    assert math.isnan(got[0].d) and got[1].d is None


def test_pages_cover_a_stored_table_once(spark):
    path = work_folder(spark, "pages")
    base_rows = spark.range(0, 1000, numPartitions=5).select(
        F.format_string("c%04d", F.pmod(F.xxhash64("id"), F.lit(400))).alias("crimeId"), F.lit("kent").alias("districtName"),
        F.lit(None).cast("double").alias("latitude"), F.lit(0.5).alias("longitude"), F.lit(None).cast("string").alias("crimeType"),
        F.lit("Open").alias("lastOutcome"),
    )
    reports.store_pages(base_rows, path)
    pages = [reports.read_page(spark, path, k, 300).orderBy("position").collect() for k in (1, 2, 3, 4, 5)]
    rows = [r for page in pages for r in page]
    assert [len(p) for p in pages] == [300, 300, 300, 100, 0]
    assert [r.position for r in rows] == list(range(1, 1001))
    assert [r.crimeId for r in rows] == sorted(r.crimeId for r in base_rows.collect())


ids = st.sampled_from(["a", "b", "c", " ", "", None])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    reports=st.lists(st.tuples(ids, st.sampled_from(["x", "y", None])), max_size=12),
    outs=st.lists(st.tuples(ids, st.sampled_from(["P", "Q", None])), max_size=12),
)
def test_base_row_count_law(spark, reports, outs):
    street = _street_rows(spark, [(cid, "kent", 51.0, 0.5, t, "Open") for cid, t in reports])
    outcomes = _outcome_rows(spark, outs)
    m = Counter(cid for cid, _ in reports if cid)
    n = Counter(cid for cid, _ in outs if cid)
    expected = sum(m[c] * max(n[c], 1) for c in m)
    table = base.build_base_table(street, outcomes)
    assert table.count() == expected
    by_district = sum(r["count"] for r in kpis.crimes_by_district(street, outcomes).collect())
    by_type = kpis.crimes_by_crime_type(street, outcomes).collect()
    assert by_district == expected == sum(r["count"] for r in by_type)
    assert {r["crimeType"] for r in by_type} == {r["crimeType"] for r in kpis.different_crimes(street).collect()}


def test_broadcast_only_within_bound(spark):
    from crimelens.operators.dimensions import broadcast_if_small

    small = spark.range(10)
    big = spark.range(1000)
    probe = spark.range(100_000).withColumnRenamed("id", "k")
    with_small = probe.join(broadcast_if_small(small, max_rows=100), probe.k == small.id)
    with_big = probe.join(broadcast_if_small(big, max_rows=100), probe.k == big.id)
    assert "broadcast" in with_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in with_big._jdf.queryExecution().analyzed().toString().lower()


def test_radius_search_prunes_by_bounding_box(spark, small_dir):
    from crimelens.operators import spatial

    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    try:
        plan = _plan(spatial.crimes_near_point(tables.street_reports(spark, small_dir), 51.49, -0.11, 1500.0))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(latitude," in pushed and "LessThanOrEqual(longitude," in pushed


def test_near_pairs_are_not_grouped_after_they_met(spark):
    """Crime b has two places near a, one in another cell; only the closest counts."""
    street = "crimeId string, month string, crimeType string, latitude double, longitude double"
    rows = [("a", 51.0, 1.0), ("b", 51.0015, 1.0), ("b", 51.0005, 1.0), ("b", 50.999, 1.0), ("c", 51.01, 1.0)]
    pairs = spatial.near_repeat_pairs(spark.createDataFrame([(i, "2018-07", "theft", *at) for i, *at in rows], street))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join")]
    [pair] = pairs.collect()
    assert (pair.crimeIdA, pair.crimeIdB) == ("a", "b") and 55 < pair.distanceM < 56


def test_near_pairs_work_out_distances_only_where_needed(spark):
    """What stands twice in a join condition is worked out for every two crimes of a cell."""
    street = "crimeId string, month string, crimeType string, latitude double, longitude double"
    plan = _plan(spatial.near_repeat_pairs(spark.createDataFrame([], street)))
    [join] = [line for line in plan.splitlines() if "Join" in line]
    assert join.count("array_min(") == 1
    assert join.count("ASIN(") == 2  # of this meeting, and of all places of two crimes


def test_near_pairs_of_crimes_with_the_same_places_come_once(spark):
    """Crimes a and b share two near places and c is at one of them, in a row that came twice; rows without an id or a place do not count."""
    street = "crimeId string, month string, crimeType string, latitude double, longitude double"
    here, there = (51.0, 1.0), (51.001, 1.0)
    rows = [("a", *here), ("b", *there), ("a", *there), ("b", *here), ("c", *there), ("c", *there)]
    rows += [(None, *here), ("", *here), ("d", None, 1.0), ("e", 0.0, 0.0), ("f", 0.0, 0.0)]
    pairs = spatial.near_repeat_pairs(spark.createDataFrame([(i, "2018-07", "theft", *at) for i, *at in rows], street))
    assert sorted((p.crimeIdA, p.crimeIdB, p.distanceM) for p in pairs.collect()) == [("a", "b", 0.0), ("a", "c", 0.0), ("b", "c", 0.0)]
