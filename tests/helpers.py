"""Comparison helpers for Spark results against expected-result SQL in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

from tests.conftest import duck


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    return v


def rows_of(df: DataFrame, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def sql_rows(data_dir: str, sql: str, places: int = 6) -> Counter:
    con = duck(data_dir)
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same_multiset(df: DataFrame, data_dir: str, sql: str, places: int = 6) -> None:
    got = rows_of(df, places)
    want = sql_rows(data_dir, sql, places)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}; missing {missing}; extra {extra}"
        )
