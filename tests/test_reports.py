"""Report semantics on a small hand-built table: ties, repeats, missing
values, and the max/min asymmetry for groups without a value."""

import random

import pytest

from stationwise.operators.extremes import extreme_rows, extremes_with_kind
from stationwise.plans import reports

SCHEMA = (
    "station string, year int, month int, max_temp double, min_temp double, "
    "air_frost int, rain double, sun double"
)
# alpha: exact May tie and an all-missing row; beta: no sunshine, no usable
# May; gamma: a repeated row and a floating-point near-tie.
ROWS = [
    ("alpha", 1990, 5, 15.0, 7.0, 0, 10.0, 200.0),
    ("alpha", 1991, 5, 16.0, 6.0, 0, 0.0, 150.0),
    ("alpha", 1992, 5, 12.0, 4.0, 1, 99.5, None),
    ("alpha", 1992, 6, None, None, None, None, None),
    ("beta", 1985, 5, 14.0, None, 0, 99.5, None),
    ("beta", 1985, 6, 18.0, 9.0, 0, 0.0, None),
    ("gamma", 2000, 5, 15.2, 7.1, 0, 20.0, 150.0),
    ("gamma", 2001, 5, 15.1, 7.2, 0, 20.0, 210.0),
    ("gamma", 2001, 5, 15.1, 7.2, 0, 20.0, 210.0),
    ("gamma", 2002, 1, 5.0, -1.0, 12, None, 30.0),
]


@pytest.fixture(scope="module")
def obs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_and_longest(obs):
    assert rows(reports.station_record_counts(obs)) == [("alpha", 4), ("beta", 2), ("gamma", 4)]
    assert rows(reports.longest_running_station(obs)) == [("alpha", 4), ("gamma", 4)]
    assert rows(reports.station_online_since(obs)) == [
        ("alpha", 1990, 4), ("beta", 1985, 2), ("gamma", 2000, 4)]


def test_may_reports_keep_exact_ties_only(obs):
    assert rows(reports.may_mean_temp(obs)) == sorted([
        ("alpha", 1990, 11.0), ("alpha", 1991, 11.0), ("alpha", 1992, 8.0),
        ("gamma", 2000, 11.149999999999999), ("gamma", 2001, 11.15), ("gamma", 2001, 11.15)])
    assert rows(reports.may_warmest_year(obs)) == [
        ("alpha", 1990, 11.0), ("alpha", 1991, 11.0), ("gamma", 2001, 11.15)]
    assert rows(reports.may_coldest_year(obs)) == [
        ("alpha", 1992, 8.0), ("gamma", 2000, 11.149999999999999)]


def test_rain_extremes(obs):
    assert rows(reports.rain_max_overall(obs)) == [("alpha", 1992, 5, 99.5), ("beta", 1985, 5, 99.5)]
    assert rows(reports.rain_min_overall(obs)) == [("alpha", 1991, 5, 0.0), ("beta", 1985, 6, 0.0)]
    assert rows(reports.rain_max_by_station(obs)) == sorted([
        ("alpha", 1992, 5, 99.5), ("beta", 1985, 5, 99.5),
        ("gamma", 2000, 5, 20.0), ("gamma", 2001, 5, 20.0), ("gamma", 2001, 5, 20.0)])
    assert rows(reports.rain_min_by_station(obs)) == sorted([
        ("alpha", 1991, 5, 0.0), ("beta", 1985, 6, 0.0),
        ("gamma", 2000, 5, 20.0), ("gamma", 2001, 5, 20.0), ("gamma", 2001, 5, 20.0)])


def test_sun_extremes_and_missing_asymmetry(obs):
    assert rows(reports.sun_max_overall(obs)) == [("gamma", 2001, 5, 210.0)] * 2
    assert rows(reports.sun_min_overall(obs)) == [("gamma", 2002, 1, 30.0)]
    assert rows(reports.sun_max_by_station(obs)) == sorted([
        ("alpha", 1990, 5, 200.0), ("beta", 1985, 5, None), ("beta", 1985, 6, None),
        ("gamma", 2001, 5, 210.0), ("gamma", 2001, 5, 210.0)], key=repr)
    assert rows(reports.sun_min_by_station(obs)) == [("alpha", 1991, 5, 150.0), ("gamma", 2002, 1, 30.0)]
    beta = obs.filter("station = 'beta'")
    assert len(reports.sun_max_overall(beta).collect()) == 2
    assert reports.sun_min_overall(beta).count() == 0


def _brute(data, value_i, kind, by_station):
    groups = {}
    for r in data:
        groups.setdefault(r[0] if by_station else None, []).append(r)
    out = []
    for g in groups.values():
        vals = [r[value_i] for r in g if r[value_i] is not None]
        if kind == "min":
            if not vals:
                continue
            out += [r for r in g if r[value_i] == min(vals)]
        elif not vals:
            out += g
        else:
            out += [r for r in g if r[value_i] == max(vals)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("kind", ["max", "min"])
@pytest.mark.parametrize("by_station", [True, False])
def test_extreme_rows_matches_brute_force(spark, kind, by_station):
    rng = random.Random(7)
    data = []
    for i in range(400):
        station = f"s{rng.randrange(6)}"
        if station == "s5":
            value = None
        else:
            value = rng.choice([None, 0.0, 1.5, 2.5, 2.5, float(rng.randrange(5))])
        data.append((station, 2000 + i % 7, 1 + i % 12, value))
    data += data[:50]
    df = spark.createDataFrame(data, "station string, year int, month int, v double")
    got = sorted((tuple(r) for r in extreme_rows(df, "v", kind, ["station"] if by_station else []).collect()), key=repr)
    assert got == _brute(data, 3, kind, by_station)


def test_extremes_with_kind_equals_separate_kinds(spark, obs):
    long = obs.select("station", "year", "month", "rain")
    both = extremes_with_kind(long, "rain", by=["station"])
    for kind in ("max", "min"):
        one = rows(extreme_rows(long, "rain", kind, ["station"]))
        assert rows(both.filter(f"kind = '{kind}'").drop("kind")) == one


def test_results_do_not_depend_on_partitioning(spark, obs):
    spread = obs.repartition(7)
    for report in (reports.rain_max_by_station, reports.may_warmest_year, reports.sun_min_overall):
        assert sorted(map(repr, report(spread).collect())) == sorted(map(repr, report(obs).collect()))
