"""All thirteen climate reports from two reads of the observations.

The first read gives a few numbers for each station, the second the months
that attain them.  ``reports`` has the same reports one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.plans.reports import DEFAULT_MONTH
from stationwise.session import bounded_broadcast, materialize

MEASURED = ("rain", "sun")
COUNTS = ("station", "cast(value as bigint) as measures")
# The columns of each report's own table; other reports hold months.
OWN_COLUMNS = {
    "station_record_counts": COUNTS,
    "longest_running_station": COUNTS,
    "station_online_since": ("station", "year as online_since", "cast(value as bigint) as measures"),
    "may_warmest_year": ("station", "year", "value as average_temp"),
    "may_coldest_year": ("station", "year", "value as average_temp"),
}


def _row(report: str, value: str, year: str | None = None, month: str | None = None) -> Column:
    def number(name: str | None) -> Column:
        return (F.lit(None) if name is None else F.col(name)).cast("int")

    return F.struct(F.lit(report).alias("report"), number(year).alias("year"), number(month).alias("month"), F.col(value).cast("double").alias("value"))


def _rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    found = df.select("station", F.inline(F.array_compact(F.array(*rows))))
    return found.select("report", "station", "year", "month", "value")


def climate_reports(obs: DataFrame) -> DataFrame:
    """``report, station, year, month, value``: a row for each row of each report.

    Ties and repeated months are kept, except in the May reports, which name
    each year once.  Where nothing was measured, every month has the missing
    maximum and none the minimum.
    """
    may = F.when(F.col("month") == DEFAULT_MONTH, (F.col("max_temp") + F.col("min_temp")) / 2).alias("may")
    obs = obs.select("station", "year", "month", *MEASURED, may)
    extremes = [f(m).alias(f"{kind}_{m}") for m in (*MEASURED, "may") for kind, f in (("max", F.max), ("min", F.min))]
    stations = bounded_broadcast(obs.groupBy("station").agg(F.count("*").alias("measures"), F.min("year").alias("since"), *extremes))
    overall = stations.agg(
        F.max("measures").alias("measures"), *[f(f"{kind}_{m}").alias(f"{kind}_{m}") for m in MEASURED for kind, f in (("max", F.max), ("min", F.min))]
    ).first()

    by_station = _rows(stations, [
        _row("station_record_counts", "measures"),
        F.when(F.col("measures") == F.lit(overall.measures), _row("longest_running_station", "measures")),
        _row("station_online_since", "measures", "since"),
    ])
    attained = [
        F.when(F.col("may") == F.col("max_may"), _row("may_warmest_year", "may", "year")),
        F.when(F.col("may") == F.col("min_may"), _row("may_coldest_year", "may", "year")),
    ]
    for m in MEASURED:
        highest, lowest = (F.lit(overall[f"{kind}_{m}"]).cast("double") for kind in ("max", "min"))
        attained += [
            F.when(F.col(m).eqNullSafe(highest), _row(f"{m}_max_overall", m, "year", "month")),
            F.when(F.col(m) == lowest, _row(f"{m}_min_overall", m, "year", "month")),
            F.when(F.col(m).eqNullSafe(F.col(f"max_{m}")), _row(f"{m}_max_by_station", m, "year", "month")),
            F.when(F.col(m) == F.col(f"min_{m}"), _row(f"{m}_min_by_station", m, "year", "month")),
        ]
    months = materialize(_rows(obs.join(stations, "station"), attained), "record-months")
    in_may = F.col("report").startswith("may_")
    return by_station.unionByName(months.where(~in_may)).unionByName(months.where(in_may).distinct())


def report_table(rows: DataFrame, name: str) -> DataFrame:
    """One report of ``climate_reports`` with its own column names."""
    columns = OWN_COLUMNS.get(name, ("station", "year", "month", f"value as {name.split('_')[0]}"))
    return rows.where(F.col("report") == name).selectExpr(*columns)
