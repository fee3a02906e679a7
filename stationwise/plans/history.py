"""Every version that a station-month has had, and when each was current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.operators.downloads import lines_of_downloads
from stationwise.operators.lines import accepted, classify_lines, data_lines
from stationwise.schema import MEASURES, STATUS_OK
from stationwise.session import bounded_broadcast


def numbered_downloads(manifest: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """``station, fetch_id, valid_from, number, next_at``: the ok downloads of
    expected stations in order.  Of downloads requested at the same time only
    the one of greatest ``fetch_id`` counts, as for the current download."""
    downloads = (
        fetch_log.where(F.col("status") == STATUS_OK)
        .join(manifest.select("station"), "station", "left_semi")
        .groupBy("station", F.col("requested_at").alias("valid_from"))
        .agg(F.max("fetch_id").alias("fetch_id"))
    )
    in_time = Window.partitionBy("station").orderBy("valid_from")
    return downloads.withColumns({"number": F.row_number().over(in_time), "next_at": F.lead("valid_from").over(in_time)})


def observation_history(manifest: DataFrame, fetch_log: DataFrame, source_lines: DataFrame) -> DataFrame:
    """One row per station, year, month and unbroken run of downloads that hold
    the month with the same measures (missing equals missing).

    ``valid_from`` and ``fetch_id`` are those of the run's first download;
    ``valid_to`` is when the station's next download after the run was
    requested, NULL for what is current.  Where a file repeats a month, its
    later line counts.  A month that vanishes and returns has a row for each
    time, and a file without observations ends all of its station's runs.
    """
    downloads = bounded_broadcast(numbered_downloads(manifest, fetch_log))
    key = ["station", "year", "month"]
    # Lines stored twice need no step of their own, as one line counts for each
    # month.  Dealt out by month, the values cross the network once; all that
    # follows works on the versions of a month.
    parsed = accepted(classify_lines(data_lines(lines_of_downloads(source_lines, downloads))))
    parsed = parsed.select(*key, "fetch_id", "line_no", *MEASURES).repartition(*key)
    last = parsed.groupBy(*key, "fetch_id").agg(F.max(F.struct("line_no", *MEASURES)).alias("last"))
    versions = last.select(*key, "fetch_id", *[F.col(f"last.{m}").alias(m) for m in MEASURES])
    versions = versions.join(downloads.drop("station"), "fetch_id")
    # Downloads in a row with equal values keep the same distance between their
    # number and their place among all downloads with these values.  A window
    # holds one month of one station, however often it was downloaded.
    alike = Window.partitionBy(*key, *MEASURES).orderBy("number")
    runs = versions.withColumn("run", F.col("number") - F.row_number().over(alike)).groupBy(*key, *MEASURES, "run")
    return runs.agg(
        F.min(F.struct("number", "valid_from", "fetch_id")).alias("first"),
        F.max(F.struct("number", "next_at")).alias("last"),
    ).select(*key, "first.valid_from", F.col("last.next_at").alias("valid_to"), "first.fetch_id", *MEASURES)


def observations_as_of(history: DataFrame, at: Column) -> DataFrame:
    """The observations that were current at the time ``at``."""
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
