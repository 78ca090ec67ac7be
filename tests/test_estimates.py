"""Approximate, sampled and learned jobs checked against exact answers and stated bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from crimelens import catalog
from crimelens.operators import approx, kpis, monthly, prediction, spatial
from crimelens.sources import tables


def _exact_distinct(spark, data_dir):
    rows = kpis.distinct_crimes_by_district(tables.street_reports(spark, data_dir), tables.crime_outcomes(spark, data_dir))
    return {r["districtName"]: r["crimes"] for r in rows.collect()}


def test_approx_distinct_within_bound(spark, data_dir):
    exact = _exact_distinct(spark, data_dir)
    est = {r["districtName"]: r["approxCrimes"] for r in catalog.approx_distinct_crimes_by_district(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for name, crimes in exact.items():
        allowed = 2 if crimes < 40 else 0.05 * crimes
        assert abs(est[name] - crimes) <= allowed, (name, est[name], crimes)


def test_quantiles_within_rank_error(spark, data_dir):
    street = tables.street_reports(spark, data_dir).toPandas()
    keep = street.crimeId.notna() & (street.crimeId != "") & street.LSOAcode.notna()
    per_area = street[keep].groupby("LSOAcode").crimeId.nunique().sort_values().to_numpy()
    n = len(per_area)
    got = catalog.approx_lsoa_crime_quantiles(spark, data_dir).first()
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        positions = [(i + 1) / n for i, v in enumerate(per_area) if v == got[col]]
        assert positions and min(abs(p - q) for p in positions) <= 0.01 + 1.0 / n, (col, got[col])


def test_frequent_locations_bounds(spark, data_dir):
    street = tables.street_reports(spark, data_dir).toPandas()
    rows = street[street.crimeId.notna() & (street.crimeId != "")]
    total = len(rows)
    counts = rows.location.value_counts(dropna=False)
    got = {r["location"]: r["approxRows"] for r in catalog.approx_frequent_locations(spark, data_dir).collect()}
    for loc, cnt in counts.items():
        key = None if (isinstance(loc, float) and math.isnan(loc)) else loc
        share = cnt / total
        if share >= 0.01:
            assert key in got
        if share < 0.009:
            assert key not in got
        if key in got:
            assert abs(got[key] - cnt) <= 0.001 * total


def test_frequent_locations_merges_partition_summaries(spark):
    # Made-up locations: one hot text spread over many partitions, many rare ones.
    rows = [("id%d" % i, "hot" if i % 3 == 0 else "rare%d" % i) for i in range(6000)]
    df = spark.createDataFrame(rows, "crimeId string, location string").repartition(12)
    got = {r["location"]: r["approxRows"] for r in approx.approx_frequent_locations(df).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 2000) <= 6000 / 51


def test_sample_is_seeded_and_sized(spark, data_dir):
    street, outcomes = tables.street_reports(spark, data_dir), tables.crime_outcomes(spark, data_dir)
    base_counts = {r["districtName"]: r["count"] for r in kpis.crimes_by_district(street, outcomes).collect()}
    first = approx.sample_base_by_district(street, outcomes, fraction=0.05, seed=3)
    second = approx.sample_base_by_district(street, outcomes, fraction=0.05, seed=3)
    a = sorted(map(tuple, first.collect()), key=repr)
    assert a == sorted(map(tuple, second.collect()), key=repr)
    per = pd.Series([r[1] for r in a]).value_counts().to_dict()
    for name, n in base_counts.items():
        mean = n * 0.05
        assert abs(per.get(name, 0) - mean) <= 4 * math.sqrt(mean * 0.95) + 1, name


def test_sample_does_not_depend_on_how_the_input_is_split(spark, data_dir):
    street, outcomes = tables.street_reports(spark, data_dir), tables.crime_outcomes(spark, data_dir)
    samples = [
        sorted(map(tuple, approx.sample_base_by_district(rows, outcomes, fraction=0.2, seed=3).collect()), key=repr)
        for rows in (street, street.repartition(7))
    ]
    assert samples[0] and samples[0] == samples[1]


def test_forecast_beats_last_month(spark, data_dir):
    street = tables.street_reports(spark, data_dir)
    series = monthly.monthly_series(street).toPandas()
    actual = series[series.month == "2019-09"].set_index("districtName").crimes
    naive = series[series.month == "2019-08"].set_index("districtName").crimes
    forecast = monthly.monthly_count_forecast(street).toPandas().set_index("districtName").forecast
    assert (forecast >= 0).all()
    assert (forecast.reindex(actual.index) - actual).abs().mean() <= (naive - actual).abs().mean()


def _auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_classifier_beats_type_rate(spark, data_dir):
    street, outcomes = tables.street_reports(spark, data_dir), tables.crime_outcomes(spark, data_dir)
    feats = prediction.crime_features(street, outcomes).toPandas()
    scored = prediction.outcome_classifier(street, outcomes).toPandas().merge(feats, on="crimeId")
    assert scored.crimeId.is_unique
    assert scored.month.between("2019-04", "2019-06").all()
    assert scored.probability.between(0, 1).all()
    train = feats[feats.month.between("2018-07", "2019-03")]
    rate = train.groupby("typeKey").label.mean()
    baseline = scored.typeKey.map(rate).fillna(train.label.mean())
    model_auc = _auc(scored.label.to_numpy(), scored.probability.to_numpy())
    assert model_auc >= _auc(scored.label.to_numpy(), baseline.to_numpy())
    if len(scored) >= 1000:
        assert model_auc >= 0.60


def test_hotspot_scores(spark, small_dir):
    cells = spatial.hotspot_significance(tables.street_reports(spark, small_dir)).toPandas()
    assert len(cells) > 0
    assert cells.pValue.between(0, 1).all()
    assert (cells.neighbourhoodCrimes >= cells.crimes).all()


def test_hotspot_scores_of_a_counted_grid(spark):
    """Three occupied cells in a study area of 4 x 5 cells, scored by hand."""
    cells = [((51.005, 0.005), 6), ((51.015, 0.005), 2), ((51.035, 0.045), 2)]
    rows = [(f"{k}-{i}", *place) for k, (place, crimes) in enumerate(cells) for i in range(crimes)]
    street = spark.createDataFrame(rows, "crimeId string, latitude double, longitude double")
    got = {round(r.cellLat): r for r in spatial.hotspot_significance(street).collect()}
    # 20 cells, sum 10, sum of squares 44: mean 0.5, deviation sqrt(2.2 - 0.25).
    # Over 9 cells: expected 4.5, spread sqrt(1.95) * sqrt((20 * 9 - 81) / 19) = 3.18756...
    spread = (1.95 * 99 / 19) ** 0.5
    low = min(got)
    assert [got[low + k].neighbourhoodCrimes for k in (0, 1, 3)] == [8, 8, 2]
    for k, local in ((0, 8), (1, 8), (3, 2)):
        assert got[low + k].z == pytest.approx((local - 4.5) / spread)
        assert not got[low + k].hotspot
    # Two-sided normal probability of z = 1.0980.
    assert got[low].pValue == pytest.approx(0.2722, abs=2e-4)


def test_kmeans_covers_all_points(spark, small_dir):
    street = tables.street_reports(spark, small_dir)
    clusters = spatial.kmeans_hotspots(street, k=5).toPandas()
    located = street.toPandas()
    located = located[
        located.crimeId.notna() & (located.crimeId != "") & located.latitude.notna() & located.longitude.notna()
        & ~((located.latitude == 0.0) & (located.longitude == 0.0))
    ]
    assert clusters.rows.sum() == len(located)
    assert len(clusters) <= 5


@pytest.mark.parametrize("k", [0, 3])
def test_top_types_per_district_k(spark, small_dir, k):
    street, outcomes = tables.street_reports(spark, small_dir), tables.crime_outcomes(spark, small_dir)
    got = kpis.top_crime_types_per_district(street, outcomes, k=k).toPandas()
    assert got.empty if k == 0 else got.position.max() <= k
