"""Stations grouped by the yearly course of their temperature and rain.

The groups are those of k-means: each station is in the zone whose centre, the
average of its stations, is nearest.  Such groups depend on where the search
starts, so many starts are tried on a bounded sample, side by side in tasks,
and the best one goes on over all stations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.plans.climate_trends import station_months
from stationwise.session import materialize

STARTS = 400
SAMPLE_STATIONS = 10_000
# Centres that move less than this have settled.
SETTLED = 1e-7


def climate_profiles(obs: DataFrame) -> DataFrame:
    """``station, profile``: the mean temperature of each calendar month, then
    its mean rain.  Stations that lack any of them are left out."""
    months = station_months(obs, "max_temp", "min_temp", "rain")
    values = (F.col("max_temp") + F.col("min_temp")) / 2, F.col("rain")
    # Rounded, so that equal climates are equal whatever order values are added in.
    normals = [F.round(F.avg(F.when(F.col("month") == m, v)), 9) for v in values for m in range(1, 13)]
    return months.groupBy("station").agg(F.array(*normals).alias("profile")).where(~F.exists("profile", F.isnull))


def numbers(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def scaled(profiles: DataFrame) -> DataFrame:
    """Each number of the profiles with average 0 and standard deviation 1 over
    all stations, or 0 where all are equal."""
    size = profiles.select(F.size("profile")).first()
    each = [F.col("profile")[i] for i in range(size[0] if size else 0)]
    if not each:
        return profiles
    spread = [F.when(F.min(v) < F.max(v), F.stddev_pop(v)).otherwise(F.lit(np.inf)) for v in each]
    mean, deviation = profiles.agg(F.array(*map(F.avg, each)), F.array(*spread)).first()
    centred = F.zip_with("profile", numbers(mean), lambda x, m: x - m)
    return profiles.select("station", F.zip_with(centred, numbers(deviation), lambda x, d: x / d).alias("profile"))


def spread_out(points: np.ndarray, zones: int, rng: np.random.Generator) -> np.ndarray:
    """Different points to start from, far ones likelier; fewer than ``zones``
    if there are no more."""
    chosen = points[rng.integers(len(points))][None, :]
    far = ((points - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < zones and far.any():
        chosen = np.vstack([chosen, points[rng.choice(len(points), p=far / far.sum())]])
        far = np.minimum(far, ((points - chosen[-1]) ** 2).sum(axis=1))
    return chosen


def settle(points: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """The squared distances left, and the centres, once no point changes its
    zone; infinite if a zone has lost all its points."""
    before = None
    while True:
        distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
        nearest = distances.argmin(axis=1)
        if len(np.unique(nearest)) < len(centres):
            return np.inf, centres
        if before is not None and (nearest == before).all():
            return float(distances.min(axis=1).sum()), centres
        before = nearest
        centres = np.stack([points[nearest == z].mean(axis=0) for z in range(len(centres))])


def best_start(profiles: DataFrame, zones: int, starts: int, sample: int) -> np.ndarray:
    """The centres of the best of ``starts`` searches over a sample."""
    spark = profiles.sparkSession
    chosen = profiles.orderBy(F.xxhash64("station"), "station").limit(sample).select("profile").collect()
    points = np.array([r["profile"] for r in chosen])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [settle(points, spread_out(points, zones, np.random.default_rng(seed))) for seed in batch["id"]]
            yield pd.DataFrame({"left": [left for left, _ in found], "centres": [c.ravel() for _, c in found]})

    found = spark.range(starts).mapInPandas(search, "left double, centres array<double>")
    return np.array(found.agg(F.min_by("centres", "left")).first()[0]).reshape(-1, points.shape[1])


def nearest_zone(centres: np.ndarray) -> Column:
    def distance(centre: np.ndarray) -> Column:
        squares = F.zip_with("profile", numbers(centre), lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(z).alias("zone")) for z, c in enumerate(centres)]))["zone"]


def climate_zones(profiles: DataFrame, zones: int = 6, starts: int = STARTS, sample: int = SAMPLE_STATIONS) -> DataFrame:
    """``station, zone`` of each of ``profiles(station, profile)``.

    Zones are numbered from 0; with fewer different profiles than ``zones`` each
    has its own.  Without stations there are no rows.
    """
    profiles = materialize(scaled(materialize(profiles, "profiles")), "scaled-profiles")
    if profiles.isEmpty():
        return profiles.select("station", F.lit(0).alias("zone"))
    centres = best_start(profiles, zones, starts, sample)
    while True:
        averages = [F.avg(F.col("profile")[i]) for i in range(centres.shape[1])]
        moved = centres.copy()
        for zone, average in profiles.groupBy(nearest_zone(centres).alias("zone")).agg(F.array(*averages)).collect():
            moved[zone] = average
        if np.abs(moved - centres).max() < SETTLED:
            return profiles.select("station", nearest_zone(centres).alias("zone"))
        centres = moved
