"""Which download of each station is current, and per-station download health.

All of these are grouped aggregates over the fetch log.  ``max`` of a struct
picks the latest attempt (by ``requested_at``, ties to the greater
``fetch_id``) in one pass with map-side partial aggregation, so a station that
is downloaded many times a day costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.schema import STATUS_OK
from stationwise.session import bounded_broadcast


def current_downloads(fetch_log: DataFrame) -> DataFrame:
    """``station, fetch_id, requested_at`` of each station's latest ok download."""
    latest = F.max(F.struct("requested_at", "fetch_id")).alias("latest")
    return (
        fetch_log.filter(F.col("status") == STATUS_OK)
        .groupBy("station")
        .agg(latest)
        .select("station", "latest.fetch_id", "latest.requested_at")
    )


def expected_current_downloads(manifest: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Current downloads of the stations listed in the manifest only."""
    return current_downloads(fetch_log).join(
        manifest.select("station"), "station", "left_semi"
    )


def lines_of_downloads(source_lines: DataFrame, downloads: DataFrame) -> DataFrame:
    """The stored lines of the given downloads (matched on ``fetch_id``).

    The download list is broadcast when its size is within bounds, so the
    line table is filtered where it is read and never shuffled for it.
    """
    keys = bounded_broadcast(downloads.select("fetch_id").distinct())
    return source_lines.join(keys, "fetch_id", "left_semi")


def latest_station_fetch(fetch_log: DataFrame, source_lines: DataFrame) -> DataFrame:
    """Current ok download of every station in the log and how many distinct
    lines it stored (0 for an empty file)."""
    current = current_downloads(fetch_log)
    stored = (
        lines_of_downloads(source_lines, current)
        .groupBy("fetch_id")
        .agg(F.count_distinct("line_no").alias("n_lines"))
    )
    return current.join(stored, "fetch_id", "left").select(
        "station",
        "fetch_id",
        "requested_at",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    )


def fetch_history(fetch_log: DataFrame) -> DataFrame:
    """Attempts, successes and failures by kind per station, with the time of
    its first attempt, last success and the bytes its successes reported."""
    status = F.col("status")
    ok = status == STATUS_OK
    return fetch_log.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(status == "not_found").alias("n_not_found"),
        F.count_if(status == "io_error").alias("n_io_error"),
        F.count_if(status == "timeout").alias("n_timeout"),
        F.min("requested_at").alias("first_requested_at"),
        F.max(F.when(ok, F.col("requested_at"))).alias("last_ok_at"),
        F.coalesce(F.sum(F.when(ok, F.col("n_bytes"))), F.lit(0))
        .cast("bigint")
        .alias("ok_bytes"),
    )


def latest_attempts(fetch_log: DataFrame) -> DataFrame:
    """Per station: its latest attempt's status and time, whether it was ever
    downloaded successfully, and how many attempts it has."""
    latest = F.max(F.struct("requested_at", "fetch_id", "status")).alias("latest")
    return fetch_log.groupBy("station").agg(
        latest,
        F.bool_or(F.col("status") == STATUS_OK).alias("ever_ok"),
        F.count(F.lit(1)).alias("n_attempts"),
    ).select(
        "station",
        F.col("latest.status").alias("last_status"),
        F.col("latest.requested_at").alias("last_requested_at"),
        "ever_ok",
        "n_attempts",
    )


def refetch_plan(manifest: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Manifest stations to download again: latest attempt failed, or never
    attempted.  ``failures_since_ok`` counts the attempts after the last ok
    one (all attempts when none was ok, 0 when never attempted)."""
    attempt = F.struct("requested_at", "fetch_id")
    per_station = fetch_log.groupBy("station").agg(
        F.max(F.struct("requested_at", "fetch_id", "status")).alias("latest"),
        F.max(F.when(F.col("status") == STATUS_OK, attempt)).alias("last_ok"),
    )
    last_ok = bounded_broadcast(per_station.select("station", "last_ok"))
    since_ok = (
        fetch_log.join(last_ok, "station")
        .groupBy("station")
        .agg(
            F.count_if(
                F.col("last_ok").isNull() | (attempt > F.col("last_ok"))
            ).alias("failures_since_ok")
        )
    )
    plan = (
        manifest.select("station")
        .join(per_station, "station", "left")
        .join(since_ok, "station", "left")
    )
    return plan.filter(
        F.col("latest").isNull() | (F.col("latest.status") != STATUS_OK)
    ).select(
        "station",
        F.col("latest.status").alias("last_status"),
        F.col("latest.requested_at").alias("last_requested_at"),
        F.coalesce("failures_since_ok", F.lit(0)).cast("bigint").alias("failures_since_ok"),
    )


def never_loaded(manifest: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Manifest stations without any ok download: the load is incomplete."""
    ok_stations = fetch_log.filter(F.col("status") == STATUS_OK).select("station")
    return manifest.select("station").join(ok_stations, "station", "left_anti")


def two_latest_ok(fetch_log: DataFrame) -> DataFrame:
    """``station, fetch_id, role`` for the current and previous ok download of
    stations with at least two.  The per-station limit of two is applied on
    each partition before the shuffle, so busy stations stay cheap."""
    w = Window.partitionBy("station").orderBy(
        F.col("requested_at").desc(), F.col("fetch_id").desc()
    )
    ranked = (
        fetch_log.filter(F.col("status") == STATUS_OK)
        .select("station", "fetch_id", "requested_at", F.row_number().over(w).alias("rn"))
        .filter(F.col("rn") <= 2)
    )
    with_prev = ranked.join(
        ranked.filter(F.col("rn") == 2).select("station"), "station", "left_semi"
    )
    return with_prev.select(
        "station",
        "fetch_id",
        F.when(F.col("rn") == 1, "current").otherwise("previous").alias("role"),
    )
