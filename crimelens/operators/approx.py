"""Approximate and sampled answers with stated error bounds.

* Distinct crimes per district with HyperLogLog++ (``approx_count_distinct``).
* Quantiles of crimes per small area with Greenwald-Khanna summaries
  (``percentile_approx``).
* Frequent location texts, from exact counts.
* A per-district Bernoulli sample of base rows driven by a seeded hash, so
  the same seed gives the same sample even when tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.operators.base import expand_rows, filter_null_ids, project_columns, weighted_base
from crimelens.schemas import BASE_COLUMNS, SOURCE_FILE


def approx_distinct_crimes_by_district(
    street: DataFrame, relative_sd: float = 0.01, path_col: str = SOURCE_FILE
) -> DataFrame:
    """Estimated distinct crime ids per district of the base table.

    The districts and ids of the base table are those of the reports with an
    id, so no join with outcomes is needed; repeats and fan-out cannot
    inflate a distinct count.
    """
    return (
        project_columns(street, path_col)
        .groupBy("districtName")
        .agg(F.approx_count_distinct("crimeId", rsd=relative_sd).cast("long").alias("approxCrimes"))
    )


def approx_lsoa_crime_quantiles(street: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of distinct crimes per small area.

    Rank error is at most 1/accuracy of the number of areas.
    """
    per_area = (
        filter_null_ids(street)
        .where(F.col("LSOAcode").isNotNull())
        .groupBy("LSOAcode")
        .agg(F.countDistinct("crimeId").alias("crimes"))
    )
    q = F.percentile_approx("crimes", [0.5, 0.9, 0.99], accuracy)
    return per_area.agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_frequent_locations(street: DataFrame, share: float = 0.01) -> DataFrame:
    """Location texts holding at least ``share`` of the report rows with an id.

    Counts are exact: places are few next to rows, so partial counts per task
    leave little to shuffle.
    """
    counts = filter_null_ids(street).groupBy("location").agg(F.count(F.lit(1)).alias("approxRows"))
    total = counts.agg(F.sum("approxRows")).scalar()
    return counts.where(F.col("approxRows") >= total * F.lit(share))


def _uniform(seed: int, *cols) -> F.Column:
    """A value in [0, 1) derived from a seeded 64-bit hash of the columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))


def sample_base_by_district(
    street: DataFrame, outcomes: DataFrame, fraction: float = 0.01, seed: int = 17, path_col: str = SOURCE_FILE
) -> DataFrame:
    """Bernoulli sample of base rows: each row kept with probability ``fraction``.

    The keep decision is a seeded hash of the row's own values and its number
    among identical rows. So identical rows are decided independently, and a
    seed gives the same sample however the input is split into tasks.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    distinct = weighted_base(street, outcomes, path_col).groupBy(*BASE_COLUMNS).agg(F.sum("rows").alias("rows"))
    values = [part for c in BASE_COLUMNS for part in (F.col(c), F.col(c).isNull())]
    return (
        expand_rows(distinct, index_col="_copy")
        .where(_uniform(seed, *values, F.col("_copy")) < F.lit(fraction))
        .select(*BASE_COLUMNS)
    )
