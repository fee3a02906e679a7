"""Reading station text files as ordered, numbered lines."""

import os

import pytest

from stationwise.sources.station_files import read_station_files


def _write(root, fetch_id, station, data: bytes):
    folder = os.path.join(root, str(fetch_id))
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{station}data.txt"), "wb") as f:
        f.write(data)


def _lines(spark, root):
    return sorted(tuple(r) for r in read_station_files(spark, root).collect())


def test_line_endings_and_names(spark, scratch):
    _write(scratch, 11, "alpha", b"one\r\ntwo\r\nthree\r\n")
    _write(scratch, 12, "Beta7", b"one\rtwo\rthree")
    _write(scratch, 13, "gamma", b"one\n\ntwo\n")
    _write(scratch, 14, "empty", b"")
    # A byte that is not UTF-8, in the preamble, as real files sometimes have.
    _write(scratch, 15, "delta", b"caf\xe9\nx\n")
    got = _lines(spark, scratch)
    assert [r for r in got if r[1] == 11] == [("alpha", 11, 1, "one"), ("alpha", 11, 2, "two"), ("alpha", 11, 3, "three")]
    assert [r for r in got if r[1] == 12] == [("Beta7", 12, 1, "one"), ("Beta7", 12, 2, "two"), ("Beta7", 12, 3, "three")]
    assert [r for r in got if r[1] == 13] == [("gamma", 13, 1, "one"), ("gamma", 13, 2, ""), ("gamma", 13, 3, "two")]
    assert not [r for r in got if r[1] == 14]
    assert [(r[2], r[3]) for r in got if r[1] == 15][1] == (2, "x")


def test_numbering_survives_files_split_across_tasks(spark, scratch):
    body = [f"line {i:05d} " + "x" * (i % 17) for i in range(3000)]
    _write(scratch, 21, "long", ("\n".join(body) + "\n").encode())
    _write(scratch, 22, "short", b"a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_station_files(spark, scratch)
        assert df.rdd.getNumPartitions() > 10
        got = sorted((r.line_no, r.line) for r in df.filter("fetch_id = 21").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, l) for i, l in enumerate(body)]


def test_numbers_do_not_depend_on_the_cluster(spark, scratch):
    """Files are packed into tasks anew at each read; names keep odd letters."""
    for i in range(6):
        _write(scratch, 40 + i, "st mary+1", b"a\nb\nc\n")
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.minPartitionNum")
    old = {n: spark.conf.get(n, None) for n in names}
    try:
        df = read_station_files(spark, scratch)
        for n, value in zip(names, ("2", "7")):
            spark.conf.set(n, value)
        got = sorted(tuple(r) for r in df.collect())
    finally:
        for n, value in old.items():
            spark.conf.set(n, value) if value is not None else spark.conf.unset(n)
    assert got == [("st mary+1", 40 + i, n, line) for i in range(6) for n, line in enumerate("abc", start=1)]


def test_round_trip_of_rendered_lines(spark, scratch):
    rows = [("st1", 31, i + 1, f"{1900 + i} 1 5.0 1.0 0 10.0") for i in range(50)]
    for station, fetch_id in {(r[0], r[1]) for r in rows}:
        text = "".join(r[3] + "\n" for r in rows if r[1] == fetch_id)
        _write(scratch, fetch_id, station, text.encode())
    assert _lines(spark, scratch) == sorted(rows)


def test_text_files_to_reports(spark, scratch):
    """From made-up station files to the load, its quarantine and a report."""
    import datetime as dt

    from stationwise.plans import reports
    from stationwise.plans.ingest import IncompleteLoadError, require_complete, run_ingest

    header = "Made-up station\r\n   yyyy  mm   tmax    tmin      af    rain     sun\r\n              degC    degC    days      mm   hours\r\n"
    _write(scratch + "/files", 1, "alpha", (header + "   2000   5   15.0   7.0   0   99.5   200.0\r\n"
                                           "   2000   6   18.0*  9.0   0   99.5#\r\n"
                                           "   2000   7   NaN    9.0   0   10.0\r\n").encode())
    _write(scratch + "/files", 2, "alpha", (header + "   1999   1   5.0   1.0   9   1.0\r\n").encode())
    _write(scratch + "/files", 3, "beta", (header + "   2001   1   5.0   1.0   9   ---   ---\r\nSite Closed\r\n").encode())
    manifest = spark.createDataFrame([("alpha",), ("beta",), ("gamma",)], "station string")
    fetch_log = spark.createDataFrame(
        [(1, "alpha", dt.datetime(2024, 5, 1), "ok"), (2, "alpha", dt.datetime(2024, 1, 1), "ok"),
         (3, "beta", dt.datetime(2024, 2, 1), "ok"), (4, "gamma", dt.datetime(2024, 2, 1), "timeout")],
        "fetch_id bigint, station string, requested_at timestamp, status string")
    out = run_ingest(spark, manifest, fetch_log, read_station_files(spark, scratch + "/files"), scratch + "/load")
    obs = out.observations()
    assert sorted((r.station, r.fetch_id, r.year, r.month) for r in obs.collect()) == [
        ("alpha", 1, 2000, 5), ("alpha", 1, 2000, 6), ("beta", 3, 2001, 1)]
    assert [(r.line_no, r.reason) for r in out.quarantine().collect()] == [(6, "bad_number")]
    status = {r.station: (r.loaded, r.fetch_id, r.n_rows, r.n_rejected) for r in out.load_status().collect()}
    assert status == {"alpha": (True, 1, 2, 1), "beta": (True, 3, 1, 0), "gamma": (False, None, 0, 0)}
    with pytest.raises(IncompleteLoadError, match="gamma"):
        require_complete(out.missing_stations())
    wettest = reports.rain_max_by_station(obs.select("station", "year", "month", "rain"))
    assert sorted(tuple(r) for r in wettest.collect()) == sorted(
        [("alpha", 2000, 5, 99.5), ("alpha", 2000, 6, 99.5), ("beta", 2001, 1, None)], key=repr)


def test_names_are_read_off_the_path_once_for_each_file(spark, scratch):
    _write(scratch, 31, "alpha", b"one\ntwo\n")
    lines = read_station_files(spark, scratch)
    assert "regexp_extract" not in lines._jdf.queryExecution().executedPlan().toString()
    assert lines.count() == 2


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for n in range(150):
        (tmp_path / str(n)).mkdir()
        (tmp_path / str(n) / "alphadata.txt").write_text("made-up line\n")
    sc = spark.sparkContext
    sc.setJobGroup("listing-test", "many folders")
    try:
        assert read_station_files(spark, str(tmp_path)).count() == 150
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing-test") for s in status.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(status.getStageInfo, stages) if info]
    assert 0 < max(tasks) < 150
