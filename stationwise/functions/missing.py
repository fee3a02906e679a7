"""Missing-value handling for typed rows written by earlier loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationwise.schema import MISSING_CODE


def missing_to_null(column: str | Column, code: int = MISSING_CODE) -> Column:
    """The column with the missing-value code turned into NULL.

    NULL stays NULL and every other value is unchanged, so Spark's aggregates
    skip missing values on their own.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c != F.lit(code), c)
