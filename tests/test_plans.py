"""Physical-plan properties the jobs rely on at scale: no Python per row,
filters and column pruning reach the Parquet scan, extremes are broadcast
joins, and line parsing needs no window and no sort-based aggregate."""

import pytest

from data_location import data_root
from stationwise.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return str(data_root() / "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["parse_observations", "rejected_lines", "station_load_status", "rain_max_by_station",
     "station_extremes_summary", "merge_monthly_revisions", "observation_revisions",
     "download_structure_check", "station_month_gaps", "approx_rain_quantiles_by_station"],
)
def test_no_python_evaluation(spark, tables, name):
    text = plan(getattr(jobs, name)(spark, tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_report_scan_is_pruned_and_filtered(spark, tables):
    text = plan(jobs.rain_max_by_station(spark, tables))
    scans = [l for l in text.splitlines() if "monthly_records.parquet" in l]
    assert scans and all("ReadSchema: struct<station:string,year:int,month:int,rain:double>" in l for l in scans)
    assert any("PushedFilters: [IsNotNull(year), IsNotNull(month), Not(EqualTo(year,-99999))" in l for l in scans)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_current_download_filter_reaches_the_scan(spark, tables):
    text = plan(jobs.station_load_status(spark, tables))
    fetch_scans = [l for l in text.splitlines() if "fetch_log.parquet" in l]
    assert fetch_scans and all("EqualTo(status,ok)" in l for l in fetch_scans)


def test_line_parsing_has_no_window_or_sort_aggregate(spark, tables):
    text = plan(jobs.parse_observations(spark, tables))
    assert "Window" not in text
    assert "SortAggregate" not in text
    assert "BroadcastHashJoin" in text
