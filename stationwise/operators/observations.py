"""Typed monthly observations from earlier loads, and revisions between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.functions.missing import missing_to_null
from stationwise.schema import MEASURES, MISSING_CODE, OBSERVATION_COLUMNS


def resolve_missing_values(records: DataFrame, measures=MEASURES) -> DataFrame:
    """Every row unchanged except that the missing-value code in the measures
    becomes NULL.  Keys (even a missing year) are left as they are."""
    return records.select(
        *[
            missing_to_null(c).alias(c) if c in measures else F.col(c)
            for c in records.columns
        ]
    )


def has_key(df: DataFrame) -> DataFrame:
    """Rows whose year and month are known."""
    return df.filter(
        (F.col("year") != F.lit(MISSING_CODE)) & (F.col("month") != F.lit(MISSING_CODE))
    )


def observations_from_records(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The observations of earlier loads: every row with a known year and
    month, repeats kept, missing measures as NULL."""
    return resolve_missing_values(has_key(records)).select(*OBSERVATION_COLUMNS, *extra)


def calendar_months(df: DataFrame) -> DataFrame:
    """Rows of months 1-12 only."""
    return df.filter(F.col("month").between(1, 12))


def merge_revisions(records: DataFrame) -> DataFrame:
    """One row per ``(station, year, month)`` holding the values of the latest
    load (``loaded_at``, ties to the greater ``batch_id``).

    ``max`` of a struct led by the load order is an ordinary aggregate with
    map-side partial aggregation, so overlapping batches and repeated rows
    collapse before any shuffle and the result does not depend on the order in
    which batches arrived.
    """
    obs = observations_from_records(records, extra=("batch_id", "loaded_at"))
    winner = F.max(F.struct("loaded_at", "batch_id", *MEASURES)).alias("w")
    return (
        obs.groupBy("station", "year", "month")
        .agg(winner)
        .select(
            "station",
            "year",
            "month",
            *[F.col(f"w.{m}").alias(m) for m in MEASURES],
            F.col("w.batch_id").alias("batch_id"),
            F.col("w.loaded_at").alias("loaded_at"),
        )
    )


def duplicate_keys(observations: DataFrame) -> DataFrame:
    """Station-months held by two or more observations, how many distinct
    value tuples they carry (missing equals missing) and in how many batches."""
    per_version = observations.groupBy(
        "station", "year", "month", *MEASURES, "batch_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("station", "year", "month")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct(F.struct(*MEASURES)).alias("n_versions"),
            F.count_distinct("batch_id").alias("n_batches"),
        )
        .filter(F.col("n_rows") >= 2)
        .select(
            "station",
            "year",
            "month",
            F.col("n_rows").cast("bigint"),
            "n_versions",
            "n_batches",
        )
    )


def missing_value_counts(observations: DataFrame) -> DataFrame:
    """Observations per station and how many lack each measure."""
    return observations.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(m).isNull()).alias(f"missing_{m}") for m in MEASURES],
    )


def _month_index(df: DataFrame) -> DataFrame:
    return df.withColumn("ym", F.col("year").cast("bigint") * 12 + F.col("month") - 1)


def record_span(observations: DataFrame) -> DataFrame:
    """First and last month of each station (months 1-12), the months between
    them inclusive and how many distinct months were observed."""
    ym = _month_index(calendar_months(observations)).select("station", "ym")
    agg = ym.groupBy("station").agg(
        F.min("ym").alias("lo"),
        F.max("ym").alias("hi"),
        F.count_distinct("ym").alias("months_present"),
    )
    return agg.select(
        "station",
        F.floor(F.col("lo") / 12).cast("int").alias("first_year"),
        (F.col("lo") % 12 + 1).cast("int").alias("first_month"),
        F.floor(F.col("hi") / 12).cast("int").alias("last_year"),
        (F.col("hi") % 12 + 1).cast("int").alias("last_month"),
        (F.col("hi") - F.col("lo") + 1).alias("span_months"),
        "months_present",
    )


def month_gaps(observations: DataFrame) -> DataFrame:
    """Calendar months strictly between a station's first and last observed
    month that have no observation at all.

    Each station's range is generated from its two end points (work grows
    with the span, not with how many rows the station has) and anti-joined
    with the observed months on ``(station, ym)``.
    """
    ym = _month_index(calendar_months(observations)).select("station", "ym")
    observed = ym.distinct()
    ends = ym.groupBy("station").agg(F.min("ym").alias("lo"), F.max("ym").alias("hi"))
    candidates = ends.filter(F.col("hi") - F.col("lo") > 1).select(
        "station",
        F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("ym"),
    )
    gaps = candidates.join(observed, ["station", "ym"], "left_anti")
    return gaps.select(
        "station",
        F.floor(F.col("ym") / 12).cast("int").alias("year"),
        (F.col("ym") % 12 + 1).cast("int").alias("month"),
    )
