"""Spatial jobs: grid densities, radius lookups, near-repeat pairs, hotspots, clusters.

Radius searches first apply a latitude/longitude bounding box, a plain range
predicate that reaches the Parquet scan and skips row groups, and only then
the exact great-circle distance. Pair searches bucket points into grid cells
no smaller than the search radius and join each cell with its neighbours
only, so candidate pairs stay local instead of all pairs within a month.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.functions.columns import haversine_m, is_valid_month
from crimelens.operators.base import DISTRICT_FROM_SOURCE_FILE_SQL, filter_null_ids
from crimelens.schemas import EARTH_RADIUS_M, VALID_MONTHS

_MONTH_LIST = ", ".join(f"'{m}'" for m in VALID_MONTHS)


def _located(street: DataFrame) -> DataFrame:
    return filter_null_ids(street).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def grid_cell(coord: str) -> F.Column:
    """Index of the 0.01-degree cell of a coordinate, computed exactly in decimal."""
    return F.floor(F.col(coord).cast("decimal(18,6)") * F.lit(100)).cast("int")


def grid_cell_counts(street: DataFrame) -> DataFrame:
    """Rows and distinct crimes per 0.01-degree latitude/longitude cell."""
    return (
        _located(street)
        .groupBy(grid_cell("latitude").alias("cellLat"), grid_cell("longitude").alias("cellLon"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("crimeId").alias("crimes"))
    )


def _bounding_box(lat: float, lon: float, radius_m: float):
    dlat = math.degrees(radius_m / EARTH_RADIUS_M) * 1.01
    coslat = max(math.cos(math.radians(min(abs(lat) + dlat, 89.9))), 1e-6)
    dlon = min(180.0, dlat / coslat)
    return lat - dlat, lat + dlat, lon - dlon, lon + dlon


def crimes_near_point(street: DataFrame, lat: float = 51.49, lon: float = -0.11, radius_m: float = 1500.0) -> DataFrame:
    """Distinct crimes and rows per crime type within ``radius_m`` of a point."""
    lat_lo, lat_hi, lon_lo, lon_hi = _bounding_box(lat, lon, radius_m)
    near = _located(street).where(
        F.col("latitude").between(lat_lo, lat_hi) & F.col("longitude").between(lon_lo, lon_hi)
    ).where(haversine_m("latitude", "longitude", F.lit(lat), F.lit(lon)) <= radius_m)
    return near.groupBy("crimeType").agg(
        F.countDistinct("crimeId").alias("crimes"), F.count(F.lit(1)).alias("rows")
    )


def near_repeat_pairs(street: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Pairs of distinct crimes of the same type and month within ``radius_m``.

    Places are bucketed into cells of at least twice ``radius_m`` on each side
    (longitude cells widen with latitude). Each place is sent to its own cell
    and to those to the east and in the next band north that lie within reach,
    so every two near places meet once, and few places are sent more than once.
    Repeated rows of one crime at one place are collapsed before the join. A
    crime with several places brings all of them, so a pair is reported where
    its closest places meet and pairs need no grouping.
    """
    reach = math.degrees(radius_m / EARTH_RADIUS_M) * 1.001
    cell_deg = 2 * reach
    crimes = (
        filter_null_ids(street)
        .where(
            is_valid_month("month")
            & F.col("crimeType").isNotNull()
            & F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull()
            & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0))
        )
        # Adding 0.0 makes -0.0 the same place as 0.0.
        .groupBy("crimeId", "month", "crimeType")
        .agg(F.collect_set(F.struct((F.col("latitude") + 0.0).alias("lat"), (F.col("longitude") + 0.0).alias("lon"))).alias("places"))
    )

    # Longitude cells widen with 1/cos of the band's pole-ward edge (one band
    # further out), so within any band a cell is never narrower than twice the
    # radius, also for points of the neighbouring band.
    def lon_width(cy):
        edge = F.greatest(F.abs(cy * cell_deg), F.abs((cy + 1) * cell_deg)) + cell_deg
        return F.lit(cell_deg) / F.greatest(F.cos(F.radians(F.least(edge, F.lit(89.9)))), F.lit(1e-6))

    def cell(degrees, width):
        return F.floor(degrees / width).cast("long")

    several = F.when(F.size("places") > 1, F.col("places"))
    cells = (
        crimes.select("month", "crimeType", "crimeId", several.alias("places"), F.explode("places").alias("at"))
        .withColumn("cy", cell(F.col("at.lat"), F.lit(cell_deg)))
        .withColumn("cx", cell(F.col("at.lon"), lon_width(F.col("cy"))))
    )
    probes = cells.withColumnsRenamed({"cy": "ownY", "cx": "ownX"}).withColumn(
        "cy", F.explode(F.sequence("ownY", cell(F.col("at.lat") + reach, F.lit(cell_deg))))
    )
    width = lon_width(F.col("cy"))
    west = F.when(F.col("cy") == F.col("ownY"), F.col("ownX")).otherwise(cell(F.col("at.lon") - width / 2, width))
    probes = probes.withColumn("cx", F.explode(F.sequence(west, cell(F.col("at.lon") + width / 2, width))))
    at_home = (F.col("cy") == F.col("ownY")) & (F.col("cx") == F.col("ownX"))
    probes = probes.withColumn("atHome", at_home).drop("ownY", "ownX")

    def distance(p, q):
        return haversine_m(p["lat"], p["lon"], q["lat"], q["lon"])

    def ends(p, q):
        """Both places, the same from either side."""
        return F.struct(F.least(p, q).alias("from"), F.greatest(p, q).alias("to"))

    a, b = F.col("a.crimeId"), F.col("b.crimeId")
    here = F.col("a.at"), F.col("b.at")
    places = [F.coalesce(f"{side}.places", F.array(f"{side}.at")) for side in "ab"]
    # Spark works out what stands twice in a join condition for every two rows
    # of a cell, needed or not. So distances stand there once.
    closest = F.array_min(
        F.flatten(
            F.transform(
                places[0],
                lambda p: F.transform(places[1], lambda q: F.struct(distance(p, q).alias("d"), ends(p, q).alias("ends"))),
            )
        )
    )
    return (
        probes.alias("a")
        .join(cells.alias("b"), [F.col(f"a.{key}") == F.col(f"b.{key}") for key in ("cx", "cy", "month", "crimeType")])
        .where(
            # Two places of one cell meet twice there, once from each side.
            ((a < b) | (~F.col("atHome") & (a != b)))
            & (distance(*here) <= radius_m)
            & ((F.col("a.places").isNull() & F.col("b.places").isNull()) | (closest["ends"] == ends(*here)))
        )
        .select(
            F.least(a, b).alias("crimeIdA"),
            F.greatest(a, b).alias("crimeIdB"),
            "a.month",
            "a.crimeType",
            distance(*here).alias("distanceM"),
        )
    )


def hotspot_significance(street: DataFrame) -> DataFrame:
    """Getis-Ord Gi* z-scores of crime counts over 0.01-degree grid cells.

    Each cell's neighbourhood is its 3x3 block. Neighbourhood sums are built
    by sending every cell's count to its nine neighbours and aggregating, so
    no pairs are formed. Cells without crimes count as zero within the
    bounding grid of occupied cells; points at exactly 0.0, 0.0 are left
    out as unknown places. ``pValue`` is two-sided from the normal
    distribution; ``hotspot`` marks cells with z above 1.96.
    """
    located = street.where(~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    cells = grid_cell_counts(located).select("cellLat", "cellLon", F.col("crimes").cast("double").alias("x"))
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    spread = cells.select("x", F.explode(offsets).alias("o"), "cellLat", "cellLon").select(
        (F.col("cellLat") + F.col("o.a")).alias("cellLat"), (F.col("cellLon") + F.col("o.b")).alias("cellLon"), "x"
    )
    sums = spread.groupBy("cellLat", "cellLon").agg(F.sum("x").alias("local"))
    stats = cells.agg(
        ((F.max("cellLat") - F.min("cellLat") + 1) * (F.max("cellLon") - F.min("cellLon") + 1)).cast("double").alias("n"),
        F.sum("x").alias("sx"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    # One scalar subquery for all three statistics, reused wherever referenced.
    summary = stats.select(
        F.struct(
            F.col("n").alias("n"),
            (F.col("sx") / F.col("n")).alias("mean"),
            F.sqrt(F.col("sxx") / F.col("n") - F.pow(F.col("sx") / F.col("n"), 2)).alias("sd"),
        )
    ).scalar()
    n, mean, sd = summary.getField("n"), summary.getField("mean"), summary.getField("sd")
    w = F.lit(9.0)
    denom = sd * F.sqrt((n * w - w * w) / (n - 1))
    z = (F.col("local") - mean * w) / denom
    scored = cells.join(sums, ["cellLat", "cellLon"]).select(
        "cellLat", "cellLon", F.col("x").cast("long").alias("crimes"), "local", z.alias("z")
    )
    p = F.lit(2.0) * (F.lit(1.0) - _normal_cdf(F.abs(F.col("z"))))
    return scored.select(
        "cellLat",
        "cellLon",
        "crimes",
        F.col("local").cast("long").alias("neighbourhoodCrimes"),
        "z",
        p.alias("pValue"),
        (F.col("z") > 1.96).alias("hotspot"),
    )


def _normal_cdf(x: F.Column) -> F.Column:
    """Standard normal CDF via the Abramowitz-Stegun erf approximation (error < 1.5e-7)."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x / math.sqrt(2.0))
    poly = t * (
        F.lit(0.254829592)
        + t * (F.lit(-0.284496736) + t * (F.lit(1.421413741) + t * (F.lit(-1.453152027) + t * F.lit(1.061405429))))
    )
    erf = F.lit(1.0) - poly * F.exp(-(x * x) / 2.0)
    return F.lit(0.5) * (F.lit(1.0) + erf)


def kmeans_hotspots(street: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """Spatial clusters of crime locations with k-means, and their centres.

    Trains Spark ML's distributed k-means (k-means|| initialisation) on the
    located rows with an id, excluding points at exactly 0.0, 0.0, then
    reports each cluster's centre and its number of rows and distinct crimes.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = _located(street).where(~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(
        points.select("crimeId", "latitude", "longitude")
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(features)
    assigned = model.transform(features)
    return assigned.groupBy("cluster").agg(
        F.avg("latitude").alias("centerLatitude"),
        F.avg("longitude").alias("centerLongitude"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("crimeId").alias("crimes"),
    ).select(F.col("cluster").cast("int"), "centerLatitude", "centerLongitude", "rows", "crimes")


def crimes_by_lsoa_month(street: DataFrame) -> DataFrame:
    """Rows and distinct crimes per small area and published month.

    The small-area series behind local trend maps; rows without an area code
    or outside the published months are left out.
    """
    return (
        filter_null_ids(street)
        .where(F.col("LSOAcode").isNotNull() & is_valid_month("month"))
        .groupBy("LSOAcode", "month")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("crimeId").alias("crimes"))
    )


# Expected-result SQL (DuckDB dialect) over street_reports.

GRID_CELL_COUNTS_SQL = """
SELECT CAST(floor(CAST(latitude AS DECIMAL(18, 6)) * 100) AS INTEGER) AS cellLat,
       CAST(floor(CAST(longitude AS DECIMAL(18, 6)) * 100) AS INTEGER) AS cellLon,
       count(*) AS rows, count(DISTINCT crimeId) AS crimes
FROM street_reports
WHERE crimeId IS NOT NULL AND crimeId <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
"""

_HAVERSINE = """2 * 6371008.8 * asin(sqrt(least(1, greatest(0,
    pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))"""

CRIMES_NEAR_POINT_SQL = f"""
SELECT crimeType, count(DISTINCT crimeId) AS crimes, count(*) AS rows
FROM street_reports
WHERE crimeId IS NOT NULL AND crimeId <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND {_HAVERSINE.format(lat1='latitude', lon1='longitude', lat2='51.49', lon2='-0.11')} <= 1500
GROUP BY crimeType
"""

NEAR_REPEAT_PAIRS_SQL = f"""
WITH p AS (
  SELECT DISTINCT crimeId, month, crimeType, latitude, longitude FROM street_reports
  WHERE crimeId IS NOT NULL AND crimeId <> '' AND month IN ({_MONTH_LIST}) AND crimeType IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
),
d AS (
  SELECT a.crimeId AS crimeIdA, b.crimeId AS crimeIdB, a.month, a.crimeType,
         {_HAVERSINE.format(lat1='a.latitude', lon1='a.longitude', lat2='b.latitude', lon2='b.longitude')} AS distanceM
  FROM p a JOIN p b ON a.month = b.month AND a.crimeType = b.crimeType AND a.crimeId < b.crimeId
   AND abs(a.latitude - b.latitude) < 0.01
)
SELECT crimeIdA, crimeIdB, month, crimeType, min(distanceM) AS distanceM
FROM d WHERE distanceM <= 200 GROUP BY ALL
"""


def lsoa_hotspots(street: DataFrame, k: int = 20) -> DataFrame:
    """The k small areas with most distinct crimes, numbered 1..k (ties by area code)."""
    from crimelens.operators.ranking import top_k

    per_area = (
        filter_null_ids(street)
        .where(F.col("LSOAcode").isNotNull())
        .groupBy("LSOAcode")
        .agg(F.countDistinct("crimeId").alias("crimes"))
    )
    order = [F.col("crimes").desc(), F.col("LSOAcode").asc()]
    return top_k(per_area, order, k).select("LSOAcode", "crimes", F.col("position").cast("int"))


def repeat_locations(street: DataFrame, min_crimes: int = 5, path_col: str = "sourceFile") -> DataFrame:
    """Places with at least ``min_crimes`` distinct crimes in one month, per district."""
    from crimelens.functions.columns import district_from_path

    return (
        filter_null_ids(street)
        .where(F.col("location").isNotNull() & (F.col("location") != F.lit("No Location")))
        .groupBy(district_from_path(path_col).alias("districtName"), "location", "month")
        .agg(F.countDistinct("crimeId").alias("crimes"), F.countDistinct("crimeType").alias("types"))
        .where(F.col("crimes") >= min_crimes)
    )


CRIMES_BY_LSOA_MONTH_SQL = f"""
SELECT LSOAcode, month, count(*) AS rows, count(DISTINCT crimeId) AS crimes
FROM street_reports
WHERE crimeId IS NOT NULL AND crimeId <> '' AND LSOAcode IS NOT NULL AND month IN ({_MONTH_LIST})
GROUP BY 1, 2
"""

REPEAT_LOCATIONS_SQL = f"""
SELECT {DISTRICT_FROM_SOURCE_FILE_SQL} AS districtName, location, month,
       count(DISTINCT crimeId) AS crimes, count(DISTINCT crimeType) AS types
FROM street_reports
WHERE crimeId IS NOT NULL AND crimeId <> '' AND location IS NOT NULL AND location <> 'No Location'
GROUP BY 1, 2, 3 HAVING count(DISTINCT crimeId) >= 5
"""

LSOA_HOTSPOTS_SQL = """
SELECT LSOAcode, crimes, position FROM (
  SELECT LSOAcode, count(DISTINCT crimeId) AS crimes,
         CAST(row_number() OVER (ORDER BY count(DISTINCT crimeId) DESC, LSOAcode ASC) AS INTEGER) AS position
  FROM street_reports
  WHERE crimeId IS NOT NULL AND crimeId <> '' AND LSOAcode IS NOT NULL
  GROUP BY LSOAcode
) WHERE position <= 20
"""
