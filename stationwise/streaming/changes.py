"""Running results kept as plain Parquet.

A streaming aggregation in ``update`` mode gives, for each micro-batch, the
whole new row of every key that changed.  These rows are appended with the
number of their micro-batch, and a key's newest row is the current one.  A
micro-batch repeated after a restart has the same number and the same rows, so
it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def append_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends the changed rows."""

    def apply(batch: DataFrame, batch_number: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_number).cast("long")).write.mode("append").parquet(path)

    return apply


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each of ``keys``, which are never null."""
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in (*keys, BATCH)]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("newest"))
    return newest.select(*keys, *[f"newest.{c}" for c in values])
