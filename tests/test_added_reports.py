"""Normals and annual totals against a brute-force pandas computation."""

import math

import pandas as pd
import pytest

from data_location import data_root
from stationwise.plans import jobs
from stationwise.sources.tables import read_monthly_records


@pytest.fixture(scope="module")
def observations(spark):
    """Every row with a known year and month, missing code as NaN."""
    df = read_monthly_records(spark, str(data_root() / "odd")).toPandas()
    df = df[(df.year != -99999) & (df.month != -99999)].copy()
    for m in ("max_temp", "min_temp", "air_frost", "rain", "sun"):
        df[m] = df[m].where(df[m] != -99999)
    return df


@pytest.fixture(scope="module")
def records(observations):
    """One row for each station and calendar month: the latest load's."""
    months = observations[observations.month.between(1, 12)]
    return months.sort_values(["loaded_at", "batch_id"]).drop_duplicates(["station", "year", "month"], keep="last")


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_climatology(spark, records):
    got = {(r.station, r.month): r for r in jobs.station_month_climatology(spark, str(data_root() / "odd")).collect()}
    want = records.groupby(["station", "month"]).agg(
        n=("year", "size"), mx=("max_temp", "mean"), mn=("min_temp", "mean"),
        rain=("rain", "mean"), sun=("sun", "mean")).reset_index()
    assert len(got) == len(want)
    for w in want.itertuples():
        g = got[(w.station, w.month)]
        assert g.n_obs == w.n
        for a, b in ((g.mean_max_temp, w.mx), (g.mean_min_temp, w.mn), (g.mean_rain, w.rain), (g.mean_sun, w.sun)):
            assert close(a, None if pd.isna(b) else float(b))


def test_months_loaded_twice_count_once(spark, scratch):
    """Made-up loads: a second one repeats two months and revises one of them."""
    import datetime as dt

    from stationwise.schema import TABLE_SCHEMAS

    def row(month, rain, batch):
        return ("st", 2000, month, 1.0, 0.0, 0, rain, 10.0, batch, dt.datetime(2024, 1, batch))

    rows = [row(1, 5.0, 1), row(1, 5.0, 1), row(2, 7.0, 1), row(1, 5.0, 2), row(2, 8.5, 2)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["monthly_records"]).write.parquet(f"{scratch}/monthly_records.parquet")
    total = jobs.annual_station_totals(spark, scratch).first()
    assert (total.total_rain, total.total_sun, total.rain_months) == (13.5, 20.0, 2)
    assert {(r.month, r.n_obs, r.mean_rain) for r in jobs.station_month_climatology(spark, scratch).collect()} == {(1, 1, 5.0), (2, 1, 8.5)}


@pytest.mark.parametrize("split", ["4096", "134217728"])
def test_every_total_has_a_rank(spark, split):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        ranks = jobs.station_rank_by_year(spark, str(data_root() / "odd"))
        assert ranks.where("(total_rain is null) != (rain_rank is null) or (total_sun is null) != (sun_rank is null)").isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_annual_totals(spark, records):
    got = {(r.station, r.year): r for r in jobs.annual_station_totals(spark, str(data_root() / "odd")).collect()}
    assert len(got) == len(records.groupby(["station", "year"]))
    for (station, year), g in records.groupby(["station", "year"]):
        r = got[(station, year)]
        rain_months = g[g.rain.notna()].month.nunique()
        assert r.rain_months == rain_months
        assert r.complete_year == (rain_months == 12)
        assert close(r.total_rain, float(g.rain.sum()) if g.rain.notna().any() else None)
        assert r.sun_months == g[g.sun.notna()].month.nunique()


def test_approx_quantiles_within_rank_error(spark, observations):
    records = observations
    got = {r.station: r for r in jobs.approx_rain_quantiles_by_station(spark, str(data_root() / "odd")).collect()}
    rains = records[records.rain.notna()].groupby("station").rain.apply(lambda s: sorted(s))
    assert set(got) == set(rains.index)
    for station, values in rains.items():
        n = len(values)
        r = got[station]
        assert r.n_rain == n
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_stations_by_year_within_five_percent(spark, observations):
    records = observations
    got = {r.year: r.approx_stations for r in jobs.approx_stations_by_year(spark, str(data_root() / "odd")).collect()}
    exact = records.groupby("year").station.nunique()
    assert set(exact.index) == set(got)
    within = sum(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact.index)
    assert within >= 0.95 * len(exact)


def test_rank_matches_pandas_and_spans_slices(spark):
    import random

    from stationwise.operators.ranking import rank_descending

    rng = random.Random(11)
    # One hot group holding most rows, with many ties and some NULLs.
    rows = [("hot" if i % 4 else f"g{i % 7}", i, rng.choice([None, 1.0, 2.0, 2.0, 3.5, float(i % 13)]))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id int, v double").repartition(9)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r.id: r.rk for r in rank_descending(df, "g", "v", "rk").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    pdf = pd.DataFrame(rows, columns=["g", "id", "v"])
    pdf["rk"] = pdf.groupby("g")["v"].rank(method="min", ascending=False)
    for r in pdf.itertuples():
        assert got[r.id] == (None if pd.isna(r.rk) else int(r.rk))


def test_station_rank_by_year(spark, records):
    got = {(r.station, r.year): r for r in jobs.station_rank_by_year(spark, str(data_root() / "odd")).collect()}
    totals = records.groupby(["station", "year"]).agg(rain=("rain", lambda s: s.sum(min_count=1))).reset_index()
    totals["rain"] = totals["rain"].round(6)
    totals["rk"] = totals.groupby("year")["rain"].rank(method="min", ascending=False)
    assert len(got) == len(totals)
    for r in totals.itertuples():
        assert got[(r.station, r.year)].rain_rank == (None if pd.isna(r.rk) else int(r.rk))
