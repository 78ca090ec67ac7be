"""Table schemas and fixed domain values of the street-crime data.

The two input schemas bind CSV columns by position: the header line of each
file is skipped and its names are ignored. Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Street report files, twelve columns in file order.
STREET_COLUMNS = [
    "crimeId",
    "month",
    "reportedBy",
    "fallsWithin",
    "longitude",
    "latitude",
    "location",
    "LSOAcode",
    "LSOAname",
    "crimeType",
    "lastOutcomeCategory",
    "context",
]

# Outcome files, ten columns in file order.
OUTCOME_COLUMNS = [
    "crimeId",
    "month",
    "reportedBy",
    "fallsWithin",
    "longitude",
    "latitude",
    "location",
    "LSOAcode",
    "LSOAname",
    "outcomeType",
]

_DOUBLE_COLUMNS = {"longitude", "latitude"}


def _positional_schema(names: list[str]) -> T.StructType:
    return T.StructType(
        [
            T.StructField(n, T.DoubleType() if n in _DOUBLE_COLUMNS else T.StringType(), True)
            for n in names
        ]
    )


STREET_SCHEMA = _positional_schema(STREET_COLUMNS)
OUTCOMES_SCHEMA = _positional_schema(OUTCOME_COLUMNS)

# Name of the column that carries the path of the file a row was read from.
SOURCE_FILE = "sourceFile"

STREET_TABLE_SCHEMA = T.StructType(
    STREET_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)]
)
OUTCOMES_TABLE_SCHEMA = T.StructType(
    OUTCOMES_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)]
)

# The base table: one row per (report, matching outcome) pair, or per unmatched report.
BASE_COLUMNS = ["crimeId", "districtName", "latitude", "longitude", "crimeType", "lastOutcome"]
BASE_SCHEMA = T.StructType(
    [
        T.StructField("crimeId", T.StringType(), True),
        T.StructField("districtName", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("crimeType", T.StringType(), True),
        T.StructField("lastOutcome", T.StringType(), True),
    ]
)

DIFFERENT_CRIMES_SCHEMA = T.StructType([T.StructField("crimeType", T.StringType(), True)])
CRIMES_BY_DISTRICT_SCHEMA = T.StructType(
    [
        T.StructField("districtName", T.StringType(), True),
        T.StructField("count", T.LongType(), False),
    ]
)
CRIMES_BY_CRIME_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("crimeType", T.StringType(), True),
        T.StructField("count", T.LongType(), False),
    ]
)

POLICE_DISTRICTS_SCHEMA = T.StructType(
    [
        T.StructField("slug", T.StringType(), False),
        T.StructField("forceName", T.StringType(), False),
        T.StructField("region", T.StringType(), False),
        T.StructField("centerLatitude", T.DoubleType(), False),
        T.StructField("centerLongitude", T.DoubleType(), False),
    ]
)

# The fifteen months the published data covers, July 2018 to September 2019.
VALID_MONTHS = [
    "2018-07",
    "2018-08",
    "2018-09",
    "2018-10",
    "2018-11",
    "2018-12",
    "2019-01",
    "2019-02",
    "2019-03",
    "2019-04",
    "2019-05",
    "2019-06",
    "2019-07",
    "2019-08",
    "2019-09",
]

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8
