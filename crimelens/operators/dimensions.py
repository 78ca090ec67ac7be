"""The police force table and size-checked broadcasting of small tables.

``police_districts`` has one row per force. It is joined to the large tables
by broadcast, but only after its row count has been checked against a bound;
beyond the bound the planner's own join choice (a shuffle join) is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension table may have to be shipped to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    Counting stops as soon as the bound is passed, so the check costs at most
    ``max_rows + 1`` rows of reading.
    """
    seen = df.limit(max_rows + 1).count()
    return F.broadcast(df) if seen <= max_rows else df


def force_names(forces: DataFrame) -> DataFrame:
    """Forces with ``slugName``: the slug with every '-' replaced by one space.

    That is the form a district name takes when derived from a file name.
    """
    return broadcast_if_small(
        forces.select(
            "slug",
            F.replace(F.col("slug"), F.lit("-"), F.lit(" ")).alias("slugName"),
            "forceName",
            "region",
            "centerLatitude",
            "centerLongitude",
        )
    )
