"""Climate zones: planted climates, the least distances possible, odd input."""

import itertools

import numpy as np

from stationwise.plans.climate_zones import climate_profiles, climate_zones

PROFILE = "station string, profile array<double>"
OBSERVATION = "station string, line_no int, year int, month int, max_temp double, min_temp double, rain double"


def left(points, zones):
    """Squared distances of points from the averages of their zones."""
    return sum(((points[zones == z] - points[zones == z].mean(axis=0)) ** 2).sum() for z in np.unique(zones))


def test_planted_climates_are_found(spark):
    rng = np.random.default_rng(1)
    climates = rng.normal(size=(6, 24)) * 10
    rows = [(f"s{i}", [float(v) for v in climates[i % 6] + rng.normal(size=24)]) for i in range(90)]
    found = {r.station: r.zone for r in climate_zones(spark.createDataFrame(rows, PROFILE), starts=40, sample=30).collect()}
    assert len(found) == 90 and set(found.values()) == set(range(6))
    assert len({(i % 6, found[f"s{i}"]) for i in range(90)}) == 6


def test_distances_are_the_least_possible(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(8, 3))
    points[:, 2] = 5.0  # never varies
    rows = [(f"s{i}", p.tolist()) for i, p in enumerate(points)]
    found = {r.station: r.zone for r in climate_zones(spark.createDataFrame(rows, PROFILE), zones=3).collect()}
    scaled = (points - points.mean(axis=0)) / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    least = min(left(scaled, np.array(z)) for z in itertools.product(range(3), repeat=8) if len(set(z)) == 3)
    assert np.isclose(left(scaled, np.array([found[f"s{i}"] for i in range(8)])), least)


def test_profiles_need_every_month_and_later_lines_count(spark):
    year = [("a", m, 2000, m, 10.0 + m, m * 1.0, 50.0) for m in range(1, 13)]
    rows = year + [("a", 20, 2000, 1, 20.0, 10.0, 90.0), ("a", 21, 2001, 1, None, 1.0, 10.0), ("a", 22, 2001, 13, 99.0, 99.0, 99.0)]
    rows += [("b", *r[1:]) for r in year[1:]] + [("b", 30, 2000, 1, 1.0, None, 5.0)]
    (profile,) = climate_profiles(spark.createDataFrame(rows, OBSERVATION)).collect()
    assert profile.station == "a"
    assert profile.profile == [15.0, *[5.0 + m for m in range(2, 13)], 50.0, *[50.0] * 11]


def test_few_or_no_stations(spark):
    rows = [("a", [1.0, 2.0]), ("b", [1.0, 2.0]), ("c", [3.0, 2.0])]
    found = {r.station: r.zone for r in climate_zones(spark.createDataFrame(rows, PROFILE), starts=4).collect()}
    assert found["a"] == found["b"] != found["c"]
    assert climate_zones(spark.createDataFrame([], PROFILE)).collect() == []
