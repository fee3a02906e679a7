"""Streaming reads of landing folders.

Rows land as Parquet files in a folder (any file layout matched by a glob);
each table is read with its declared schema, never inferred, and
``max_files_per_trigger`` bounds the size of one micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stationwise.schema import TABLE_SCHEMAS

# Every micro-batch saves every partition of its state, changed or not, so their
# number sets its time.  A running result has one small row for each station,
# station-month or attempt; these partitions hold many millions of them.
STATE_PARTITIONS = 16


def read_landing(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the rows of ``table`` landing under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@contextmanager
def few_state_partitions(spark: SparkSession, most: int = STATE_PARTITIONS) -> Iterator[None]:
    """Streams first started in this block keep their state in at ``most`` so many
    partitions, however many the session's shuffles have.  A stream that goes on
    from a checkpoint keeps the number it has there."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything that has landed, in micro-batches, then stop.

    The checkpoint records offsets and state, so running again with the same
    checkpoint continues after the last committed micro-batch.
    """
    query = (
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
