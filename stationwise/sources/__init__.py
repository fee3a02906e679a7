"""Inputs: the station tables and downloaded station text files."""

from stationwise.sources.station_files import read_station_files
from stationwise.sources.tables import (
    read_fetch_log,
    read_manifest,
    read_monthly_records,
    read_source_lines,
    read_table,
    table_path,
)

__all__ = [
    "read_fetch_log",
    "read_manifest",
    "read_monthly_records",
    "read_source_lines",
    "read_station_files",
    "read_table",
    "table_path",
]
