"""Read downloaded station text files as ordered, numbered lines.

A station file only makes sense in line order: data start after the units
line.  Spark's line reader keeps the order of lines inside each file split but
does not number them, so numbering is done in two cheap steps that never put a
whole file into one task:

1. every line gets ``monotonically_increasing_id()`` right at the scan, which
   counts up in file order inside each split;
2. a per-split summary (first id, number of lines) is turned into the number
   of lines that precede each split of the same file, and joined back.

How files are packed into tasks depends on the cluster at that moment, so the
scanned lines are written once with their ids and both steps read that copy.

The reader accepts CRLF, CR and LF line endings, and a final line ending adds
no line.  Zero-byte files give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.session import bounded_broadcast, materialize

# A station file is named "<station>data.txt"; its folder names the download.
STATION_FROM_NAME = r"([^/]+)data\.txt$"
FETCH_ID_FROM_FOLDER = r"/([0-9]+)/[^/]+$"


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Inside the block a task lists many folders.  Spark gives each folder a
    task of its own, up to 10,000, and with a folder for every download
    starting them takes far longer than listing."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_station_files(
    spark: SparkSession,
    root: str,
    station_pattern: str = STATION_FROM_NAME,
    fetch_id_pattern: str | None = FETCH_ID_FROM_FOLDER,
    file_glob: str = "*data.txt",
) -> DataFrame:
    """Every line of every station file below ``root``.

    Returns ``station string, fetch_id bigint, line_no int, line string``.
    ``station`` is group 1 of ``station_pattern`` applied to the file path
    (case kept); ``fetch_id`` is group 1 of ``fetch_id_pattern`` (NULL when the
    pattern is None or does not match).
    """
    with folders_listed_together(spark):
        files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob).text(root)
    scanned = files.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("rid"),
    )
    raw = materialize(scanned, "scanned-lines")
    splits = raw.groupBy("path", "split_start").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n")
    )
    before = Window.partitionBy("path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Names are read off the path once for each split, not for each line.  The
    # path is URL-encoded, but a plus sign in it stands for itself.
    decoded = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    fetch_id = F.regexp_extract(decoded, fetch_id_pattern, 1) if fetch_id_pattern else F.lit(None).cast("string")
    splits = splits.select(
        "path",
        "split_start",
        "first_rid",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"),
        F.regexp_extract(decoded, station_pattern, 1).alias("station"),
        F.nullif(fetch_id, F.lit("")).try_cast("bigint").alias("fetch_id"),
    )
    numbered = raw.join(bounded_broadcast(splits), ["path", "split_start"])
    return numbered.select(
        "station",
        "fetch_id",
        (F.col("lines_before") + (F.col("rid") - F.col("first_rid")) + 1)
        .cast("int")
        .alias("line_no"),
        "line",
    )
