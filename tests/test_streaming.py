"""Streaming load on hand-built downloads arriving out of order, split across
micro-batches and delivered twice: the final tables equal the batch load."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from stationwise.operators.extremes import extreme_rows
from stationwise.plans.ingest import ingest_observations
from stationwise.plans.loaded_files import LoadedFiles
from stationwise.schema import FETCH_LOG, MONTHLY_RECORDS, SOURCE_LINES, STATION_MANIFEST
from stationwise.streaming import running
from stationwise.streaming.changes import append_changes, current_rows
from stationwise.streaming.ingest import load_downloads, load_lines, load_rejected_lines
from stationwise.streaming.sources import STATE_PARTITIONS, few_state_partitions, read_landing, run_to_end

MARKER = "   degC degC days mm hours"


def _file(fetch_id, station, first_year, n):
    lines = ["Made-up station for the test", MARKER]
    lines += [f"{first_year + i // 12} {1 + i % 12} 10.{i % 10} 2.0 0 {i % 7}.5 9.0" for i in range(n)]
    lines.append("1999 5 1.0 bad 0 1.0")
    return [(fetch_id, station, None, i + 1, l) for i, l in enumerate(lines)]


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_stream_handles_late_split_and_repeated_downloads(spark, scratch):
    ts = lambda d: f"2024-{d} 00:00:00"
    fetch = [
        (1, "alpha", ts("01-01"), ts("01-01"), "ok", 200, 10),
        (2, "alpha", ts("02-01"), ts("02-01"), "ok", 200, 10),
        (3, "beta", ts("01-05"), None, "timeout", None, None),
        (4, "beta", ts("03-01"), ts("03-01"), "ok", 200, 10),
        (5, "gamma", ts("01-01"), None, "io_error", None, None),
    ]
    fetch_df = spark.createDataFrame(fetch, "fetch_id long, station string, requested_at string, "
                                     "completed_at string, status string, http_code int, n_bytes long")
    fetch_df = fetch_df.select(*[F.col(f.name).cast(f.dataType) for f in FETCH_LOG.fields])
    lines = _file(1, "alpha", 1990, 30) + _file(2, "alpha", 1990, 31) + _file(4, "beta", 2000, 12)
    lines_df = spark.createDataFrame(lines, SOURCE_LINES)
    manifest = spark.createDataFrame([("alpha",), ("beta",), ("gamma",)], "station string").select(
        *[(F.col(f.name) if f.name == "station" else F.lit(None).cast(f.dataType)).alias(f.name)
          for f in STATION_MANIFEST.fields])
    expected = sorted(map(repr, ingest_observations(manifest, fetch_df, lines_df).collect()))

    land = f"{scratch}/landing"
    # Newest alpha download lands first, in two halves; the older one later.
    _land(spark, [r for r in lines if r[0] == 2 and r[3] % 2 == 0], SOURCE_LINES, f"{land}/lines", "a1")
    _land(spark, [f for f in fetch_df.collect() if f.fetch_id in (2, 5)], FETCH_LOG, f"{land}/fetch", "a1")
    files = LoadedFiles(spark, f"{scratch}/job", manifest)

    def run():
        load_lines(files, read_landing(spark, f"{land}/lines/*/*.parquet", "source_lines", 1), f"{scratch}/ck-lines")
        load_downloads(files, read_landing(spark, f"{land}/fetch/*/*.parquet", "fetch_log", 1), f"{scratch}/ck-log")

    run()
    _land(spark, [r for r in lines if r[0] == 2 and r[3] % 2 == 1], SOURCE_LINES, f"{land}/lines", "b1")
    _land(spark, [r for r in lines if r[0] in (1, 4)], SOURCE_LINES, f"{land}/lines", "b2")
    _land(spark, [r for r in lines if r[0] == 4], SOURCE_LINES, f"{land}/lines", "b3")
    _land(spark, [f for f in fetch_df.collect() if f.fetch_id in (1, 3, 4)], FETCH_LOG, f"{land}/fetch", "b1")
    run()
    got = sorted(map(repr, files.observations().collect()))
    assert got == expected
    status = {r.station: (r.loaded, r.fetch_id) for r in files.load_status().collect()}
    assert status == {"alpha": (True, 2), "beta": (True, 4), "gamma": (False, None)}


def test_running_rain_max_and_counts_equal_batch(spark, scratch):
    rows = []
    for i in range(300):
        station = f"s{i % 4}"
        rain = None if station == "s3" else float((i * 37) % 11)
        rows.append((station, 1990 + i // 12, 1 + i % 12, 1.0, 0.0, 0, rain, None, i % 5, None))
    records = spark.createDataFrame(rows, MONTHLY_RECORDS)
    land = f"{scratch}/records"
    for k in range(3):
        _land(spark, rows[k::3], MONTHLY_RECORDS, land, f"c{k}")
    stream = lambda: read_landing(spark, f"{land}/*/*.parquet", "monthly_records", 1)

    # A restart in the middle: the second run goes on from the kept rows.
    best = f"{scratch}/rain-max"
    keep = lambda: run_to_end(stream().writeStream.foreachBatch(running.append_wettest(best)), f"{scratch}/ck1")
    keep()
    late = [("s3", 2020, 1, 1.0, 0.0, 0, 2.0, None, 9, None), ("s0", 2020, 1, 1.0, 0.0, 0, 10.0, None, 9, None)]
    _land(spark, late, MONTHLY_RECORDS, land, "late")
    keep()
    records = records.unionByName(spark.createDataFrame(late, MONTHLY_RECORDS))
    got = running.wettest_months(spark, best)
    want = extreme_rows(records.select("station", "year", "month", "rain"), "rain", "max", ["station"])
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))

    run_to_end(running.record_counts(stream()).writeStream.outputMode("update")
               .foreachBatch(append_changes(f"{scratch}/counts")), f"{scratch}/ck2")
    counts = {r.station: r.measures for r in current_rows(spark, f"{scratch}/counts", ["station"]).collect()}
    assert counts == {"s0": 76, "s1": 75, "s2": 75, "s3": 76}


def test_quarantine_stream_appends_each_rejected_line_once(spark, scratch):
    from stationwise.operators.lines import rejected_lines

    # A made-up file whose real units line lands after a later one.
    body = ["Made-up station", "notes", MARKER, "1990 1 1.0 0.5 0 1.0", "1990 2 1.0 0.5 0 bad",
            "1990 3 1.0 0.5 0 1.0 2.0", "", "1990 4 NaN 0.5 0 1.0", "x DEGC y", "1990 5 1.0 0.5 0 1.0$"]
    rows = [(7, "alpha", None, i + 1, l) for i, l in enumerate(body)]
    land = f"{scratch}/landing"
    _land(spark, [r for r in rows if r[3] >= 8], SOURCE_LINES, land, "a1")
    files = LoadedFiles(spark, f"{scratch}/job", spark.createDataFrame([], STATION_MANIFEST))
    run = lambda: load_lines(files, read_landing(spark, f"{land}/*/*.parquet", "source_lines", 1), f"{scratch}/checkpoint")
    run()
    first = {(r.line_no, r.reason) for r in files.all_rejected().collect()}
    assert first == {(10, "bad_number")}
    _land(spark, [r for r in rows if r[3] < 8], SOURCE_LINES, land, "b1")
    _land(spark, rows, SOURCE_LINES, land, "b2")
    run()
    got = [(r.line_no, r.reason) for r in files.all_rejected().collect()]
    want = [(r.line_no, r.reason) for r in rejected_lines(spark.createDataFrame(rows, SOURCE_LINES)).collect()]
    assert sorted(got) == sorted(want)
    assert len(got) == len(set(got))


def test_outages_whatever_order_attempts_land_in(spark, scratch):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows, expected = [], []
    for station, n, share in (("a", 60, 0.5), ("b", 40, 0.9), ("c", 30, 1.0), ("d", 5, 0.0)):
        # Attempts up to three weeks apart, some at the same moment.
        at, run = start, []
        for i in range(n):
            at += dt.timedelta(hours=rng.choice([0, 5, 500]))
            ok = rng.random() >= share
            rows.append((len(rows), station, at, None, "ok" if ok else rng.choice(["timeout", "OK", None]), None, None))
            if not ok:
                run.append(rows[-1])
            if run and (ok or i == n - 1):
                expected.append((station, run[0][0], run[0][2], run[-1][2], len(run), at if ok else None))
                run = []
    land, table = f"{scratch}/landing", f"{scratch}/pieces"

    def run_stream():
        pieces = running.outage_pieces(read_landing(spark, f"{land}/*/*.parquet", "fetch_log", 1))
        run_to_end(pieces.writeStream.outputMode("update").foreachBatch(append_changes(table)), f"{scratch}/checkpoint")
        return running.outages(current_rows(spark, table, ["station", "month"])).collect()

    mixed = rng.sample(rows, len(rows))
    _land(spark, mixed[:50], FETCH_LOG, land, "a1")
    assert 0 < len(run_stream())
    _land(spark, mixed[40:90], FETCH_LOG, land, "b1")
    _land(spark, mixed[90:], FETCH_LOG, land, "b2")
    assert sorted(map(tuple, run_stream()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_merged_revisions_keep_no_state(spark, scratch):
    """The latest load wins though it lands first, and a month is not held in
    memory between micro-batches."""
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [("s", 2000, 1, 3.0, None, 0, 1.0, None, 9, at(3)), ("s", 2000, 1, 2.0, 1.0, 0, 1.0, None, 8, at(3)),
            ("s", 2000, 1, 1.0, 1.0, 0, 1.0, None, 10, at(2)), ("s", 2000, 2, -99999.0, 1.0, 0, 1.0, None, 1, at(1))]
    for k, row in enumerate(rows):
        _land(spark, [row], MONTHLY_RECORDS, f"{scratch}/landing", f"c{k}")
        stream = read_landing(spark, f"{scratch}/landing/*/*.parquet", "monthly_records")
        run_to_end(stream.writeStream.foreachBatch(running.append_revisions(f"{scratch}/table")), f"{scratch}/checkpoint")
    found = running.merged_revisions(spark, f"{scratch}/table").orderBy("month").collect()
    assert [(r.month, r.max_temp, r.min_temp, r.batch_id) for r in found] == [(1, 3.0, None, 9), (2, None, 1.0, 1)]
    assert not os.path.exists(f"{scratch}/checkpoint/state")


def test_running_results_have_few_state_partitions(spark, scratch):
    """However many partitions shuffles have, a micro-batch saves few."""
    rows = [(n, f"s{n % 3}", dt.datetime(2024, 1, 1 + n), None, "ok", None, None) for n in range(6)]
    _land(spark, rows, FETCH_LOG, f"{scratch}/landing", "a1")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        with few_state_partitions(spark):
            status = running.fetch_status(read_landing(spark, f"{scratch}/landing/*/*.parquet", "fetch_log"))
            run_to_end(status.writeStream.outputMode("update").foreachBatch(append_changes(f"{scratch}/table")), f"{scratch}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for operator in ("0", "1"):
        partitions = [p for p in os.listdir(f"{scratch}/checkpoint/state/{operator}") if p.isdigit()]
        assert 0 < len(partitions) <= STATE_PARTITIONS
    assert {r.station: r.n_attempts for r in current_rows(spark, f"{scratch}/table", ["station"]).collect()} == {"s0": 2, "s1": 2, "s2": 2}


def test_quarantine_alone_skips_lines_that_plainly_parse(spark, scratch):
    """It has the same rejected lines and stores few others."""
    from stationwise.operators.lines import rejected_lines

    # Made-up lines: plain, flagged and missing values, then every kind of fault.
    body = ["Made-up station", MARKER, *[f"  {1900 + i}   1   10.{i % 10}*   ---   0    77.5#" for i in range(40)],
            "1990 1 1.0 0.5 0 1.0 9.0 Provisional", "1990 1 1.0 0.5 0 1.0 Provisional", "1990 2 1.0 0.5 0.5 1.0", "--- 2 1.0 0.5 0 1.0",
            "1990 3 1.0 0.5 0", "1990 4 1.0 0.5 0 1.0 ----", "99999999999 5 1.0 0.5 0 1.0", "1990 6 1.0 0.5 99999999999 1.0", "1990 7 1.0 0.5 0 1.0$",
            "1990 8 1.0 * 0 1.0", "1990,9,1.0,0.5,0,x", "1990 10 1.0 0.5 0 1.0\n", "1990 11 1.0 0.5 0 1.0\u00a02", "-99999 1 1.0 0.5 0 1.0", "site closed", ""]
    rows = [(7, "alpha", None, i + 1, l) for i, l in enumerate(body)]
    _land(spark, rows, SOURCE_LINES, f"{scratch}/landing", "a1")
    files = LoadedFiles(spark, f"{scratch}/job", spark.createDataFrame([], STATION_MANIFEST))
    load_rejected_lines(files, read_landing(spark, f"{scratch}/landing/*/*.parquet", "source_lines"), f"{scratch}/checkpoint")
    want = rejected_lines(spark.createDataFrame(rows, SOURCE_LINES)).collect()
    assert len(want) >= 12
    assert sorted(map(tuple, files.all_rejected().collect())) == sorted(map(tuple, want))
    assert spark.read.parquet(files.lines_path).count() < 25
