"""Declared schemas of the station tables and the codes shared by every job.

Nothing here is inferred from data: the input tables are read with these
schemas so that a stray file with a different layout fails loudly instead of
silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Code that earlier loads stored for a missing value ("---" in the files).
MISSING_CODE = -99999

# The five monthly measures, in file order, with their Spark types.
MEASURES: tuple[str, ...] = ("max_temp", "min_temp", "air_frost", "rain", "sun")
MEASURE_TYPES: dict[str, T.DataType] = {
    "max_temp": T.DoubleType(),
    "min_temp": T.DoubleType(),
    "air_frost": T.IntegerType(),
    "rain": T.DoubleType(),
    "sun": T.DoubleType(),
}

# Reasons a data line is quarantined, in the order they are tested.
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_NUMBER = "bad_number"
REASON_MISSING_KEY = "missing_key"

# Download outcomes recorded in the fetch log.
STATUS_OK = "ok"
FETCH_STATUSES: tuple[str, ...] = ("ok", "not_found", "io_error", "timeout")


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


STATION_MANIFEST = _fields(
    ("station", T.StringType()),
    ("display_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("elevation_m", T.IntegerType()),
    ("listed_at", T.TimestampType()),
)

FETCH_LOG = _fields(
    ("fetch_id", T.LongType()),
    ("station", T.StringType()),
    ("requested_at", T.TimestampType()),
    ("completed_at", T.TimestampType()),
    ("status", T.StringType()),
    ("http_code", T.IntegerType()),
    ("n_bytes", T.LongType()),
)

SOURCE_LINES = _fields(
    ("fetch_id", T.LongType()),
    ("station", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
)

MONTHLY_RECORDS = _fields(
    ("station", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("max_temp", T.DoubleType()),
    ("min_temp", T.DoubleType()),
    ("air_frost", T.IntegerType()),
    ("rain", T.DoubleType()),
    ("sun", T.DoubleType()),
    ("batch_id", T.LongType()),
    ("loaded_at", T.TimestampType()),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "station_manifest": STATION_MANIFEST,
    "fetch_log": FETCH_LOG,
    "source_lines": SOURCE_LINES,
    "monthly_records": MONTHLY_RECORDS,
}

# Columns of a typed monthly observation.
OBSERVATION_COLUMNS: tuple[str, ...] = ("station", "year", "month") + MEASURES

# Columns of an observation parsed from a station file: the line it came from
# identifies it.
PARSED_COLUMNS: tuple[str, ...] = ("station", "fetch_id", "line_no", "year", "month") + MEASURES
