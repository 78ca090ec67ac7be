"""Column expressions shared by the jobs.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimelens.schemas import EARTH_RADIUS_M, VALID_MONTHS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_id(crime_id: str | Column = "crimeId") -> Column:
    """True when a row carries a crime id: not null and not the empty string.

    One space, or any other white space, is an id; nothing is trimmed.
    """
    c = _col(crime_id)
    return c.isNotNull() & (c != F.lit(""))


def file_name(path: str | Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def district_from_path(path: str | Column) -> Column:
    """District name encoded in a monthly file name.

    '2018-07/2018-07-carrow-and-lisle-street.csv' gives 'carrow and lisle':
    take the file name, cut it at its first '.', split on '-', drop trailing
    empty pieces, drop the first two pieces (year and month) and the last one
    (the file kind), and join the rest with single spaces. Case is kept and
    names with fewer than four pieces give '' rather than null.
    """
    stem = F.substring_index(file_name(path), ".", 1)
    pieces = F.split(F.regexp_replace(stem, "-+$", ""), "-")
    kept = F.slice(pieces, 3, F.greatest(F.size(pieces) - 3, F.lit(0)))
    return F.array_join(kept, " ")


def file_month(path: str | Column) -> Column:
    """The month folder of a source file: the text before the first '/'."""
    return F.substring_index(_col(path), "/", 1)


def is_valid_month(month: str | Column) -> Column:
    """True when the month text is exactly one of the fifteen published months."""
    return _col(month).isin(VALID_MONTHS)


def month_number(month: str | Column) -> Column:
    """Months since year 0 of a 'YYYY-MM' text (year * 12 + month - 1).

    Only meaningful for valid month texts; callers filter with is_valid_month.
    """
    m = _col(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1


def month_from_number(n: str | Column) -> Column:
    """Inverse of month_number: 'YYYY-MM' text."""
    c = _col(n)
    return F.format_string("%04d-%02d", F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"))


def resolve_last_outcome(
    outcome_type: str | Column = "outcomeType",
    last_outcome_category: str | Column = "lastOutcomeCategory",
) -> Column:
    """The matched outcome when it is not null, else the report's own status."""
    return F.coalesce(_col(outcome_type), _col(last_outcome_category))


def haversine_m(
    lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column,
    radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))

