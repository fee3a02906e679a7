"""Climate reports over an observations DataFrame.

Every report takes observations (``station, year, month`` and the five
measures, NULL where missing) and returns a DataFrame; none of them collects
or prints.  Names follow what each report computes: the warmest May is the
one with the highest mean temperature.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.operators.extremes import extreme_rows, extremes_with_kind
from stationwise.operators.ranking import rank_descending
from stationwise.schema import MEASURES
from stationwise.session import bounded_broadcast, materialize

DEFAULT_MONTH = 5


def station_record_counts(obs: DataFrame) -> DataFrame:
    """Observations per station, counting months with every value missing."""
    return obs.groupBy("station").agg(F.count(F.lit(1)).alias("measures"))


def longest_running_station(obs: DataFrame) -> DataFrame:
    """Station(s) with the most observations (rows, not span of years)."""
    return extreme_rows(station_record_counts(obs), "measures", "max")


def station_online_since(obs: DataFrame) -> DataFrame:
    """First year of record and observation count of every station."""
    return (
        obs.groupBy("station")
        .agg(F.min("year").alias("online_since"), F.count(F.lit(1)).alias("measures"))
        .orderBy("station")
    )


def month_mean_temp(obs: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """``(max_temp + min_temp) / 2`` of every observation of ``month`` having
    both temperatures; repeats kept, not rounded."""
    return obs.filter(
        (F.col("month") == month)
        & F.col("max_temp").isNotNull()
        & F.col("min_temp").isNotNull()
    ).select(
        "station",
        "year",
        ((F.col("max_temp") + F.col("min_temp")) / 2).alias("average_temp"),
    )


def may_mean_temp(obs: DataFrame) -> DataFrame:
    """Mean temperature of every May observation with both temperatures."""
    return month_mean_temp(obs, DEFAULT_MONTH)


def _month_extreme_year(obs: DataFrame, kind: str, month: int) -> DataFrame:
    means = month_mean_temp(obs, month)
    return (
        extreme_rows(means, "average_temp", kind, by=["station"])
        .distinct()
        .orderBy("station", "year")
    )


def may_warmest_year(obs: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Per station, the year(s) whose ``month`` had the highest mean temperature."""
    return _month_extreme_year(obs, "max", month)


def may_coldest_year(obs: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Per station, the year(s) whose ``month`` had the lowest mean temperature."""
    return _month_extreme_year(obs, "min", month)


def month_warmest_coldest_years(obs: DataFrame) -> DataFrame:
    """For every station and calendar month value, the warmest and coldest
    years by mean temperature (both kinds from one aggregate)."""
    means = obs.filter(
        F.col("max_temp").isNotNull() & F.col("min_temp").isNotNull()
    ).select(
        "station",
        "month",
        "year",
        ((F.col("max_temp") + F.col("min_temp")) / 2).alias("mean_temp"),
    )
    hits = extremes_with_kind(means, "mean_temp", by=["station", "month"])
    return hits.select(
        "station",
        "month",
        F.when(F.col("kind") == "max", "warmest").otherwise("coldest").alias("kind"),
        "year",
        "mean_temp",
    ).distinct()


def _measure_extremes(obs: DataFrame, measure: str, kind: str, per_station: bool) -> DataFrame:
    return extreme_rows(
        obs.select("station", "year", "month", measure),
        measure,
        kind,
        by=["station"] if per_station else [],
    )


def rain_max_overall(obs: DataFrame) -> DataFrame:
    """The wettest station-month(s) across all stations, ties kept."""
    return _measure_extremes(obs, "rain", "max", False)


def rain_min_overall(obs: DataFrame) -> DataFrame:
    """The driest station-month(s) across all stations, missing rain left out, ties kept."""
    return _measure_extremes(obs, "rain", "min", False)


def rain_max_by_station(obs: DataFrame) -> DataFrame:
    """Each station's wettest month(s), ties kept; a station without rain values returns all its months."""
    return _measure_extremes(obs, "rain", "max", True)


def rain_min_by_station(obs: DataFrame) -> DataFrame:
    """Each station's driest month(s), missing rain left out, ties kept."""
    return _measure_extremes(obs, "rain", "min", True)


def sun_max_overall(obs: DataFrame) -> DataFrame:
    """The sunniest station-month(s) across all stations, ties kept."""
    return _measure_extremes(obs, "sun", "max", False)


def sun_min_overall(obs: DataFrame) -> DataFrame:
    """The dullest station-month(s) across all stations, missing sunshine left out, ties kept."""
    return _measure_extremes(obs, "sun", "min", False)


def sun_max_by_station(obs: DataFrame) -> DataFrame:
    """Each station's sunniest month(s), ties kept; a station without sunshine values returns all its months."""
    return _measure_extremes(obs, "sun", "max", True)


def sun_min_by_station(obs: DataFrame) -> DataFrame:
    """Each station's dullest month(s), missing sunshine left out, ties kept."""
    return _measure_extremes(obs, "sun", "min", True)


def measure_extreme_rows(
    obs: DataFrame, measure: str = "rain", kind: str = "max", per_station: bool = True
) -> DataFrame:
    """Observations attaining the max or min of any measure, overall or per
    station, as ``station, year, month, value`` (value as double)."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, not {measure!r}")
    values = obs.select(
        "station", "year", "month", F.col(measure).cast("double").alias("value")
    )
    return extreme_rows(values, "value", kind, by=["station"] if per_station else [])


def _measure_values(obs: DataFrame) -> DataFrame:
    return obs.select("station", "year", "month", *[F.col(m).cast("double").alias(m) for m in MEASURES])


def _all_extremes() -> list[Column]:
    """The highest and lowest value of every measure, for one aggregate."""
    return [f(m).alias(f"{kind}_{m}") for m in MEASURES for kind, f in (("max", F.max), ("min", F.min))]


def _record_months(values: DataFrame, extreme: Callable[[str], Column]) -> DataFrame:
    """``station, year, month, measure, kind, value``: a row for each extreme
    that an observation attains.  ``extreme`` gives the column or constant of
    a name from ``_all_extremes``.  As in ``extreme_rows``, a missing value
    attains a missing maximum and never a minimum."""
    hits = [
        F.when(attained, F.struct(F.lit(m).alias("measure"), F.lit(kind).alias("kind"), F.col(m).alias("value")))
        for m in MEASURES
        for kind, attained in (
            ("max", F.col(m).eqNullSafe(extreme(f"max_{m}"))),
            ("min", F.col(m) == extreme(f"min_{m}")),
        )
    ]
    return values.select(
        "station", "year", "month", F.inline(F.filter(F.array(*hits), lambda hit: hit.isNotNull()))
    )


def station_extremes_summary(obs: DataFrame) -> DataFrame:
    """Every station's record months: highest and lowest of each measure."""
    values = _measure_values(obs)
    extremes = values.groupBy(F.col("station").alias("of_station")).agg(*_all_extremes())
    extremes = bounded_broadcast(extremes)
    joined = values.join(extremes, values["station"].eqNullSafe(extremes["of_station"]))
    hits = _record_months(joined, F.col)
    return hits.select("station", "measure", "kind", "year", "month", "value")


def overall_extremes_summary(obs: DataFrame) -> DataFrame:
    """Network-wide record months: highest and lowest of each measure.

    The ten extremes are one row, so they go into the second scan as constants."""
    values = _measure_values(obs)
    extremes = values.agg(*_all_extremes()).first()
    hits = _record_months(values, lambda name: F.lit(extremes[name]).cast("double"))
    return hits.select("measure", "kind", "station", "year", "month", "value")


def rain_quantiles_by_station(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of monthly rain per station.

    ``percentile_approx`` keeps a mergeable sketch per station, so a station
    with a very long history is summarized without sorting its rows; the rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("rain", [0.1, 0.5, 0.9], accuracy).alias("q")
    return (
        obs.filter(F.col("rain").isNotNull())
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n_rain"), q)
        .select(
            "station",
            "n_rain",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def stations_by_year(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct stations observed in each year
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return obs.groupBy("year").agg(
        F.approx_count_distinct("station", rsd).cast("bigint").alias("approx_stations")
    )


# The thirteen result tables of a full climate report run, by name.
CLIMATE_REPORTS = {
    "station_record_counts": station_record_counts,
    "longest_running_station": longest_running_station,
    "station_online_since": station_online_since,
    "may_warmest_year": may_warmest_year,
    "may_coldest_year": may_coldest_year,
    "rain_max_overall": rain_max_overall,
    "rain_min_overall": rain_min_overall,
    "rain_max_by_station": rain_max_by_station,
    "rain_min_by_station": rain_min_by_station,
    "sun_max_overall": sun_max_overall,
    "sun_min_overall": sun_min_overall,
    "sun_max_by_station": sun_max_by_station,
    "sun_min_by_station": sun_min_by_station,
}


def station_month_climatology(obs: DataFrame) -> DataFrame:
    """Long-term normals: per station and calendar month (1-12), how many
    observations there are and the mean of each temperature, rain and
    sunshine over the years that have a value."""
    months = obs.filter(F.col("month").between(1, 12))
    return months.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("max_temp").alias("mean_max_temp"),
        F.avg("min_temp").alias("mean_min_temp"),
        F.avg("rain").alias("mean_rain"),
        F.avg("sun").alias("mean_sun"),
    )


def exact_sum(measure: str) -> Column:
    """Sum that does not depend on the order of the rows, so that equal totals
    are equal (readings have a few decimals)."""
    return F.sum(F.col(measure).cast("decimal(28,6)")).cast("double")


def annual_station_totals(obs: DataFrame) -> DataFrame:
    """Per station and year: total rain and sunshine over the months that
    have a value, how many distinct months (1-12) have each, and whether the
    year is complete (all twelve months have rain)."""
    months = obs.filter(F.col("month").between(1, 12))
    return months.groupBy("station", "year").agg(
        exact_sum("rain").alias("total_rain"),
        F.count_distinct(F.when(F.col("rain").isNotNull(), F.col("month"))).alias("rain_months"),
        exact_sum("sun").alias("total_sun"),
        F.count_distinct(F.when(F.col("sun").isNotNull(), F.col("month"))).alias("sun_months"),
    ).withColumn("complete_year", F.col("rain_months") == 12)


def station_rank_by_year(obs: DataFrame) -> DataFrame:
    """Per year, every station's total rain and sunshine with its rank among
    that year's stations (1 = wettest / sunniest; ties share a rank; NULL
    when the station has no value that year)."""
    totals = annual_station_totals(obs).select("station", "year", "total_rain", "total_sun")
    totals = materialize(totals, "annual-totals")
    ranked = rank_descending(totals, "year", "total_rain", "rain_rank")
    ranked = rank_descending(ranked, "year", "total_sun", "sun_rank")
    return ranked.select("station", "year", "total_rain", "rain_rank", "total_sun", "sun_rank")
