"""Rank within groups without putting a group into one task.

``rank() over (partition by g order by v desc)`` sorts each group in a single
task.  Here the distinct ``(g, v)`` pairs are counted first (map-side), then
range-partitioned on ``(g, v desc)`` and written once, so every slice holds a
contiguous run of the order and one group may span many slices.  Running
counts inside each slice plus the totals of the earlier slices of the same
group give each value's rank exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.session import bounded_broadcast, materialize


def rank_descending(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the competition rank of ``value`` within
    ``group``, greatest first (ties share a rank, the next rank skips); NULL
    when ``value`` is NULL."""
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ordered = counts.repartitionByRange(F.col(group), F.col(value).desc())
    sliced = materialize(ordered.withColumn("_slice", F.spark_partition_id()), "rank-slices")
    before_here = Window.partitionBy("_slice", group).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = sliced.withColumn("_in_slice", F.coalesce(F.sum("_n").over(before_here), F.lit(0)))
    earlier_slices = Window.partitionBy(group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy("_slice", group)
        .agg(F.sum("_n").alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(earlier_slices), F.lit(0)))
        .select("_slice", group, "_offset")
    )
    ranks = within.join(bounded_broadcast(offsets), ["_slice", group]).select(
        group, value, (F.col("_offset") + F.col("_in_slice") + 1).alias(name)
    )
    return df.join(bounded_broadcast(ranks), [group, value], "left").select(*df.columns, name)
