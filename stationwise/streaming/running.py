"""Running results kept current as rows arrive, in any order.

Most functions turn a stream into a stateful streaming aggregation whose
state lives in the query's checkpoint, so a restart resumes without counting
any row twice.  All of them are order-insensitive: maxima of structs led by
the ordering columns, counts and logical ORs give the same final state
whatever order micro-batches arrive in.

Where there would be as much state as data, as with a row for every
station-month, each micro-batch is summed up and appended instead, and the
appended rows are merged when they are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.operators.extremes import extreme_rows
from stationwise.operators.observations import has_key, merge_revisions, observations_from_records
from stationwise.schema import MEASURES, STATUS_OK
from stationwise.session import scratch_scope

from .changes import append_changes


def fetch_status(fetch_log: DataFrame) -> DataFrame:
    """Per station: latest attempt's status and time, ever downloaded ok,
    number of attempts.  A fetch-log row delivered twice counts once."""
    attempts = fetch_log.dropDuplicates(["fetch_id"])
    return (
        attempts.groupBy("station")
        .agg(
            F.max(F.struct("requested_at", "fetch_id", "status")).alias("latest"),
            F.max((F.col("status") == STATUS_OK).cast("int")).alias("ever_ok"),
            F.count(F.lit(1)).alias("n_attempts"),
        )
        .select(
            "station",
            F.col("latest.status").alias("last_status"),
            F.col("latest.requested_at").alias("last_requested_at"),
            (F.col("ever_ok") == 1).alias("ever_ok"),
            "n_attempts",
        )
    )


def record_counts(records: DataFrame) -> DataFrame:
    """Observations per station (repeats and overlapping batches counted)."""
    return has_key(records).groupBy("station").agg(F.count(F.lit(1)).alias("measures"))


def append_revisions(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends the latest load's row of each
    station-month in the batch."""
    append = append_changes(path)
    return lambda batch, batch_number: append(merge_revisions(batch), batch_number)


def merged_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Current row per station-month: the latest load wins (``loaded_at``,
    then ``batch_id``), whatever order batches arrived in."""
    return merge_revisions(spark.read.parquet(path))


def append_wettest(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each station's wettest months
    of the batch, with how often each row is there."""
    append = append_changes(path)

    def apply(batch: DataFrame, batch_number: int) -> None:
        with scratch_scope(batch.sparkSession):
            rain = observations_from_records(batch).select("station", "year", "month", "rain")
            wettest = extreme_rows(rain, "rain", "max", ["station"])
            append(wettest.groupBy(*wettest.columns).agg(F.count("*").cast("int").alias("times")), batch_number)

    return apply


def wettest_months(spark: SparkSession, path: str) -> DataFrame:
    """Each station's wettest months so far, ties and repeats kept; a station
    without rain values has all its rows."""
    best = extreme_rows(spark.read.parquet(path).distinct(), "rain", "max", ["station"])
    return best.select("station", "year", "month", "rain", F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("copy")).drop("copy")


def outage_pieces(fetch_log: DataFrame) -> DataFrame:
    """``station, month, pieces``: the failed attempts of each calendar month,
    cut after every ok attempt.

    A piece holds its first and last failed attempt, how many there are and the
    ok attempt that ends it.  A late attempt changes its own month only, and a
    month of one station is all that is ever sorted at once.
    """
    ok = F.col("status").eqNullSafe(F.lit(STATUS_OK)).alias("ok")
    month = F.date_trunc("month", "requested_at").alias("month")
    attempts = F.sort_array(F.collect_set(F.struct("requested_at", "fetch_id", ok)))
    months = fetch_log.groupBy("station", month).agg(attempts.alias("attempts"))
    n = F.size("attempts")
    oks = F.array_compact(F.transform("attempts", lambda a, i: F.when(a["ok"], i)))
    # A month that ends with failures has one more piece, which is still open.
    ends = F.when(F.element_at("attempts", -1)["ok"], oks).otherwise(F.concat(oks, F.array(n)))
    starts = F.concat(F.array(F.lit(0)), F.transform(oks, lambda i: i + 1))

    def piece(start: Column, end: Column) -> Column:
        first, last = F.get("attempts", start), F.get("attempts", end - 1)
        failed = end > start
        return F.struct(
            F.when(failed, F.struct(first["requested_at"].alias("at"), first["fetch_id"].alias("fetch_id"))).alias("first"),
            F.when(failed, last["requested_at"]).alias("last_failed_at"),
            (end - start).cast("long").alias("n_failed"),
            F.get("attempts", end)["requested_at"].alias("recovered_at"),
        )

    pieces = F.zip_with(F.slice(starts, F.lit(1), F.size(ends)), ends, piece)
    return months.select("station", "month", pieces.alias("pieces"))


def outages(pieces: DataFrame) -> DataFrame:
    """One row for each unbroken run of failed attempts, over months if need be.

    Only a month's first piece and an open last one can belong to a run of
    another month, so at most two rows a month and station are put in order.
    """
    rows = pieces.select("station", "month", F.posexplode("pieces").alias("n", "piece")).select("station", "month", "n", "piece.*")
    edge = (F.col("n") == 0) | F.col("recovered_at").isNull()
    before = Window.partitionBy("station").orderBy("month", "n").rowsBetween(Window.unboundedPreceding, -1)
    run = F.coalesce(F.count("recovered_at").over(before), F.lit(0))
    joined = rows.where(edge).withColumn("run", run).groupBy("station", "run").agg(
        F.min("first").alias("first"), F.max("last_failed_at").alias("last_failed_at"), F.sum("n_failed").alias("n_failed"), F.max("recovered_at").alias("recovered_at")
    )
    found = joined.drop("run").unionByName(rows.where(~edge).drop("month", "n")).where("n_failed > 0")
    return found.select("station", F.col("first.fetch_id").alias("first_fetch_id"), F.col("first.at").alias("started_at"), "last_failed_at", "n_failed", "recovered_at")
