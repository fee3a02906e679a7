"""Observations loaded bit by bit, from files that come in any order.

Two plain Parquet tables under one folder, both only ever appended to:

``lines``      every line of the files, parsed once, on its own
``downloads``  the downloads whose lines are there, a few values each

A reader takes each expected station's newest download from ``downloads`` and
that download's data lines from ``lines``.  So one small file added to
``downloads`` replaces a station's rows, lines of a load that stopped before
that are never seen, and lines written twice count once.

A folder is filled either by batches (``add_newer``, ``add_in_batches``) or by
streams (``stationwise.streaming.ingest``), not by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.functions.line_grammar import is_footer, is_marker, may_be_marker, tokens
from stationwise.operators.downloads import expected_current_downloads, lines_of_downloads
from stationwise.operators.lines import LINE_COLUMNS, accepted, classify_lines, rejected
from stationwise.plans.ingest import load_status
from stationwise.schema import STATUS_OK
from stationwise.session import bounded_broadcast, materialize, scratch_scope

VALUES = "year int, month int, max_temp double, min_temp double, air_frost int, rain double, sun double"
LINES_SCHEMA = f"station string, fetch_id bigint, line_no int, line string, reason string, {VALUES}, outcome string"
DOWNLOADS_SCHEMA = "station string, fetch_id bigint, requested_at timestamp, status string"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line but footers with its values or the ``reason`` it has none.

    Which lines are data is not known before a file's units line has come, so
    lines above it are here too; ``outcome`` marks lines that may be it.
    """
    classified = classify_lines(lines.where(~is_footer(F.col("line"))))
    units = may_be_marker(F.col("line")) & is_marker(tokens(F.col("line")))
    outcome = F.when(units, "units").when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    # The text of a line that parsed is not needed again.
    text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    values = [c for c in classified.columns if c not in (*LINE_COLUMNS, "reason")]
    return classified.select("station", "fetch_id", "line_no", text, "reason", *values, outcome.alias("outcome"))


def download_rows(fetch_log: DataFrame) -> DataFrame:
    return fetch_log.select("station", "fetch_id", "requested_at", "status")


class LoadedFiles:
    """The two tables under ``root`` and what they say about the stations of
    ``manifest``."""

    def __init__(self, spark: SparkSession, root: str, manifest: DataFrame):
        self.spark = spark
        self.manifest = manifest
        self.lines_path = f"{root.rstrip('/')}/lines"
        self.downloads_path = f"{root.rstrip('/')}/downloads"
        for path, schema in ((self.lines_path, LINES_SCHEMA), (self.downloads_path, DOWNLOADS_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    # ------------------------------------------------------------- reading

    def current(self) -> DataFrame:
        """``station, fetch_id, requested_at`` of each loaded station's newest download."""
        downloads = self.spark.read.schema(DOWNLOADS_SCHEMA).parquet(self.downloads_path)
        return expected_current_downloads(self.manifest, downloads)

    def data_lines(self) -> DataFrame:
        """The lines below each file's first units line, each once."""
        lines = self.spark.read.schema(LINES_SCHEMA).parquet(self.lines_path)
        first = lines.where("outcome = 'units'").groupBy("fetch_id").agg(F.min("line_no").alias("units_line_no"))
        below = lines.join(bounded_broadcast(first), "fetch_id").where("line_no > units_line_no")
        # Grouping by doubles would turn -0.0 into 0.0; their first value does
        # not, and unlike that of strings needs no sort.
        below = below.drop("outcome", "units_line_no")
        doubles = [name for name, kind in below.dtypes if kind == "double"]
        once = below.groupBy(*[c for c in below.columns if c not in doubles]).agg(*[F.first(c).alias(c) for c in doubles])
        return once.select(*below.columns)

    def observations(self) -> DataFrame:
        return accepted(lines_of_downloads(self.data_lines(), self.current()))

    def quarantine(self) -> DataFrame:
        """Rejected lines of the stations' newest downloads."""
        return rejected(lines_of_downloads(self.data_lines(), self.current()))

    def all_rejected(self) -> DataFrame:
        """Rejected lines of every file."""
        return rejected(self.data_lines())

    def load_status(self) -> DataFrame:
        current = self.current()
        return load_status(self.manifest, current, lines_of_downloads(self.data_lines(), current))

    # ------------------------------------------------------------- loading

    def newer(self, fetch_log: DataFrame) -> DataFrame:
        """Newest ok downloads of expected stations that are newer than what is loaded."""
        held = self.current().select("station", F.struct("requested_at", "fetch_id").alias("held"))
        newest = expected_current_downloads(self.manifest, fetch_log).join(held, "station", "left")
        return newest.where(F.col("held").isNull() | (F.struct("requested_at", "fetch_id") > F.col("held"))).drop("held")

    def append_lines(self, downloads: DataFrame, source_lines: DataFrame) -> None:
        """Parse the lines of ``downloads``; no reader sees them yet."""
        ids = downloads.agg(F.min("fetch_id").alias("low"), F.max("fetch_id").alias("high")).first()
        # Downloads of one time have neighbouring numbers, so the scan can skip the rest.
        near = source_lines.where(F.col("fetch_id").between(ids.low, ids.high))
        parsed_lines(lines_of_downloads(near, downloads)).write.mode("append").parquet(self.lines_path)

    def add(self, downloads: DataFrame, source_lines: DataFrame) -> bool:
        """Load ``downloads``; all of them count from the same moment, when one
        file with their names is there.  False if there are none."""
        with scratch_scope(self.spark):
            downloads = materialize(downloads, "new-downloads")
            if downloads.isEmpty():
                return False
            self.append_lines(downloads, source_lines)
            listed = download_rows(downloads.withColumn("status", F.lit(STATUS_OK)))
            listed.coalesce(1).write.mode("append").parquet(self.downloads_path)
            return True

    def add_newer(self, fetch_log: DataFrame, source_lines: DataFrame) -> bool:
        """Replace the rows of every station that has a newer ok download.  Done
        again, it changes nothing."""
        return self.add(self.newer(fetch_log), source_lines)

    def next_batch(self, fetch_log: DataFrame, period: str) -> DataFrame | None:
        """The downloads still to load from the earliest ``period`` that has any."""
        started = F.unix_micros(F.date_trunc(period, "requested_at"))
        newer = self.newer(fetch_log)
        first = newer.agg(F.min(started).alias("first")).first().first
        return None if first is None else newer.where(started == first)

    def add_in_batches(self, fetch_log: DataFrame, source_lines: DataFrame, period: str = "month", most: int | None = None) -> int:
        """Load in order of download time, one ``period`` (as in ``date_trunc``)
        after the other, and at ``most`` so many.  After a stop, call it again:
        it goes on with what is not loaded.  Returns the number of batches."""
        done = 0
        while most is None or done < most:
            with scratch_scope(self.spark):
                batch = self.next_batch(fetch_log, period)
                if batch is None:
                    break
                self.add(batch, source_lines)
            done += 1
        return done
