"""All rows that attain an extremum, ties kept.

The reports ask for every observation equal to the greatest (or smallest)
value of its group, so ``max_by``, ``row_number`` or ``limit(1)`` would lose
ties.  The extremum is computed as a grouped aggregate (partial aggregation
before the shuffle, so a station holding a third of the rows is no hotter than
any other) and joined back with null-safe equality:

* no groups: the aggregate is a single row, always broadcast;
* grouped: the aggregate has one row per group; it is broadcast when its size
  is within bounds, otherwise both sides are shuffled on the group keys and
  adaptive execution splits skewed partitions.

``max`` removes nothing first, so a group whose value is always missing
returns all of its rows (NULL equals NULL).  ``min`` drops missing values
first, so such a group is absent.  Comparisons are exact on doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.session import bounded_broadcast

KINDS = ("max", "min")


def _keys_match(left: DataFrame, right: DataFrame, by: Sequence[str]) -> list[Column]:
    return [left[k].eqNullSafe(right[f"_by_{i}"]) for i, k in enumerate(by)]


def extremes_with_kind(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    kinds: Sequence[str] = KINDS,
) -> DataFrame:
    """Rows of ``df`` attaining the max and/or min of ``value`` per group of
    ``by``, with a ``kind`` column ('max' or 'min').  A row attaining both
    appears once per kind.  One aggregate serves every kind."""
    for k in kinds:
        if k not in KINDS:
            raise ValueError(f"kind must be one of {KINDS}, not {k!r}")
    by = list(by)
    if not by:
        # Whole-table extremes: one semi-join on the value per kind.
        parts = [extreme_rows(df, value, k).withColumn("kind", F.lit(k)) for k in kinds]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    aggs = [F.max(value).alias("_max")] if "max" in kinds else []
    if "min" in kinds:
        aggs.append(F.min(value).alias("_min"))
    base = df if "max" in kinds else df.filter(F.col(value).isNotNull())
    ext = base.groupBy(*[F.col(k).alias(f"_by_{i}") for i, k in enumerate(by)]).agg(*aggs)
    ext = bounded_broadcast(ext)
    joined = base.join(ext, _keys_match(base, ext, by), "inner")
    v = F.col(value)
    kind_flags = []
    if "max" in kinds:
        kind_flags.append(F.when(v.eqNullSafe(F.col("_max")), F.lit("max")))
    if "min" in kinds:
        kind_flags.append(F.when(v.isNotNull() & (v == F.col("_min")), F.lit("min")))
    hits = F.filter(F.array(*kind_flags), lambda x: x.isNotNull())
    return joined.select(*[base[c] for c in df.columns], F.explode(hits).alias("kind"))


def extreme_rows(
    df: DataFrame,
    value: str,
    kind: str = "max",
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the max or min of their group.

    Same columns as ``df``; ties and repeated rows are all kept.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    by = list(by)
    agg = F.max(value) if kind == "max" else F.min(value)
    base = df if kind == "max" else df.filter(F.col(value).isNotNull())
    ext = base.groupBy(*[F.col(k).alias(f"_by_{i}") for i, k in enumerate(by)]).agg(
        agg.alias("_extreme")
    )
    ext = bounded_broadcast(ext) if by else F.broadcast(ext)
    cond = _keys_match(base, ext, by) + [base[value].eqNullSafe(ext["_extreme"])]
    return base.join(ext, cond, "left_semi")
