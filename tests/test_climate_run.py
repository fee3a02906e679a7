"""The report run: it stops at the gate when an expected station never
loaded, and writes all thirteen reports when every station loaded."""

import pytest
from pyspark.sql import functions as F

from data_location import data_root
from stationwise.plans import jobs, reports
from stationwise.plans.ingest import IncompleteLoadError, require_complete
from stationwise.sources.tables import read_table


@pytest.fixture(scope="module")
def complete_tables(spark, tmp_path_factory):
    """The smallest tables with the manifest cut to stations that have an ok
    download, so the load is complete."""
    src = str(data_root() / "odd")
    out = str(tmp_path_factory.mktemp("complete"))
    fetch = read_table(spark, src, "fetch_log")
    ok = fetch.filter(F.col("status") == "ok").select("station").distinct()
    read_table(spark, src, "station_manifest").join(ok, "station", "left_semi").write.parquet(
        f"{out}/station_manifest.parquet")
    for name in ("fetch_log", "source_lines", "monthly_records"):
        read_table(spark, src, name).write.parquet(f"{out}/{name}.parquet")
    return out


def test_gate_stops_the_run(spark):
    tables = str(data_root() / "odd")
    missing = jobs.require_complete_gate(spark, tables)
    assert missing.count() > 0
    with pytest.raises(IncompleteLoadError) as stop:
        require_complete(missing)
    assert any(r.station in str(stop.value) for r in missing.collect())
    log = jobs.climate_report_run(spark, tables).collect()
    assert [r.report for r in log if r.status == "skipped"] == list(reports.CLIMATE_REPORTS)
    assert sorted(r.detail for r in log if r.status == "missing") == sorted(r.station for r in missing.collect())
    assert len(log) == 13 + missing.count()


def test_every_missing_station_is_named(spark, caplog):
    stations = [f"made-up-{i:02d}" for i in range(25)]
    with pytest.raises(IncompleteLoadError) as stop:
        require_complete(spark.createDataFrame([(s,) for s in stations], "station string"))
    assert stop.value.total == 25
    assert all(any(s in r.getMessage() for r in caplog.records) for s in stations)
    assert spark.read.parquet(stop.value.listed_in).count() == 25


def test_complete_load_writes_every_report(spark, complete_tables):
    assert jobs.require_complete_gate(spark, complete_tables).count() == 0
    log = {r.report: r for r in jobs.climate_report_run(spark, complete_tables).collect()}
    assert set(log) == set(reports.CLIMATE_REPORTS)
    obs = jobs.ingest_station_files(spark, complete_tables).select(
        "station", "year", "month", "max_temp", "min_temp", "air_frost", "rain", "sun")
    for name, report in reports.CLIMATE_REPORTS.items():
        assert log[name].status == "written"
        written = spark.read.parquet(log[name].detail)
        assert sorted(map(repr, written.collect())) == sorted(map(repr, report(obs).collect()))
