"""Values that cannot be right, and stations recorded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.operators.observations import calendar_months
from stationwise.schema import MEASURES, PARSED_COLUMNS
from stationwise.session import materialize

USUAL = ("max_temp", "min_temp", "rain", "sun")


def impossible(measure: str) -> Column:
    if measure == "air_frost":
        days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
        return ~F.col("air_frost").between(0, days)
    if measure in ("rain", "sun"):
        return F.col(measure) < 0
    return F.col("min_temp") > F.col("max_temp")


def mark_suspects(obs: DataFrame, spread: float = 10.0) -> DataFrame:
    """``obs`` of months 1 to 12 with suspect values made missing, and
    ``suspects``: each one's ``measure, value, reason``.

    ``impossible`` are negative amounts, more days of frost than the month has
    and a minimum above the maximum.  ``unusual`` is what lies further from the
    station's median for that calendar month than ``spread`` times the median
    distance from it.  Every line of a file counts on its own.
    """
    obs = materialize(calendar_months(obs), "observations")
    medians = obs.groupBy("station", "month").agg(*[F.median(m).alias(f"{m}_median") for m in USUAL])
    away = {m: F.abs(F.col(m) - F.col(f"{m}_median")) for m in USUAL}
    compared = obs.join(medians, ["station", "month"])
    spreads = compared.groupBy("station", "month").agg(*[F.median(away[m]).alias(f"{m}_spread") for m in USUAL])
    known = compared.join(spreads, ["station", "month"])

    def reason(measure: str) -> Column:
        found = F.when(impossible(measure), "impossible")
        if measure in USUAL:
            s = F.col(f"{measure}_spread")
            found = found.when((s > 0) & (F.round(away[measure], 3) > F.round(spread * s, 3)), "unusual")
        return F.when(F.col(measure).isNotNull(), found)

    reasons = known.select(*PARSED_COLUMNS, *[reason(m).alias(f"{m}_reason") for m in MEASURES])
    suspects = [
        F.when(F.col(f"{m}_reason").isNotNull(), F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), F.col(f"{m}_reason").alias("reason")))
        for m in MEASURES
    ]
    kept = [F.when(F.col(f"{m}_reason").isNull(), F.col(m)).alias(m) for m in MEASURES]
    return reasons.select(*PARSED_COLUMNS[:5], *kept, F.array_compact(F.array(*suspects)).alias("suspects"))


def duplicate_series(months: DataFrame) -> DataFrame:
    """``station, twin, n_equal, n_both``: for each station the other one that
    has the same temperatures and rain in most months, ties to the smaller name.

    ``months`` has one row for each month of a station; months that lack one of
    the three values are not compared.  ``n_both`` counts the months that both
    can be compared in.  Stations whose series are the same throughout are
    compared as one, so a record stored under thousands of names costs no more
    than one stored once.
    """
    measures = ["max_temp", "min_temp", "rain"]
    at = (F.col("year") * 12 + F.col("month")).alias("at")
    full = months.dropna(subset=measures).select("station", at, *[(F.col(m) + 0.0).alias(m) for m in measures])
    full = materialize(full, "full-months")
    prints = [F.bit_xor(F.xxhash64(F.lit(seed), "at", *measures)).alias(f"print{seed}") for seed in (1, 2)]
    series = full.groupBy("station").agg(F.count("*").alias("n"), *prints)
    alike = ["n", "print1", "print2"]
    kinds = series.groupBy(*alike).agg(F.min("station").alias("kind"))
    members = materialize(series.join(kinds, alike).select("station", "kind", "n"), "series")
    # The smallest name of the same series, and for that station the next one.
    second = members.where("station != kind").groupBy("kind").agg(F.min("station").alias("second"))
    same = members.join(second, "kind").select(
        "station", "kind", F.col("n").alias("n_equal"), F.when(F.col("station") == F.col("kind"), F.col("second")).otherwise(F.col("kind")).alias("twin"), F.col("kind").alias("twin_kind")
    )
    once = full.join(members.where("station = kind").select("station"), "station", "left_semi")
    other = once.withColumnRenamed("station", "twin")
    equal = once.join(other, ["at", *measures]).where("station != twin").groupBy(F.col("station").alias("kind"), "twin").agg(F.count("*").alias("n_equal"))
    best = equal.groupBy("kind").agg(F.max("n_equal").alias("n_equal"))
    near = equal.join(best, ["kind", "n_equal"]).groupBy("kind", "n_equal").agg(F.min("twin").alias("twin"))
    offers = same.unionByName(members.join(near, "kind").select("station", "kind", "n_equal", "twin", F.col("twin").alias("twin_kind")))
    # More equal months first, then the smaller name.
    chosen = offers.groupBy("station", "kind").agg(F.min(F.struct((-F.col("n_equal")).alias("less"), "twin", "twin_kind")).alias("best")).select("station", "kind", "best.*")
    pairs = chosen.select("kind", "twin_kind").distinct()
    both = (
        pairs.join(once.select(F.col("station").alias("kind"), "at"), "kind")
        .join(once.select(F.col("station").alias("twin_kind"), "at"), ["twin_kind", "at"])
        .groupBy("kind", "twin_kind")
        .agg(F.count("*").alias("n_both"))
    )
    found = chosen.join(both, ["kind", "twin_kind"]).select("station", "twin", (-F.col("less")).alias("n_equal"), "n_both")
    return months.select("station").distinct().join(found, "station", "left").fillna(0, ["n_equal", "n_both"])
