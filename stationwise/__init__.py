"""Monthly climate-station data on Spark: load loosely formatted station files
into typed observations, quarantine bad lines, check that every expected
station loaded, and report records and extremes with all ties kept."""

__version__ = "0.1.0"
