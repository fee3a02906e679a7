"""The whole load: expected stations' current downloads to typed observations.

``run_ingest`` is the production job.  It reads the three input tables,
selects each expected station's current download, parses its data lines and
writes, under one output folder:

``lines/outcome=accepted``  the observations table (one row per parsed line)
``lines/outcome=rejected``  the quarantine of lines that failed, with reasons
``load_status``             one row per expected station
``missing_stations``        expected stations without any ok download

Accepted and rejected lines are written by a single job as two partitions of
one dataset, so the files are parsed once.  Everything else is derived from
what was written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.operators.downloads import (
    expected_current_downloads,
    lines_of_downloads,
    never_loaded,
)
from stationwise.operators.lines import (
    LINE_COLUMNS,
    accepted,
    classify_lines,
    extract_data_lines,
    rejected,
)
from stationwise.schema import PARSED_COLUMNS
from stationwise.session import materialize

log = logging.getLogger(__name__)


class IncompleteLoadError(RuntimeError):
    """Some expected stations have no successful download."""

    def __init__(self, total: int, last: str, listed_in: str):
        self.total = total
        self.listed_in = listed_in
        super().__init__(
            f"incomplete load: {total} expected station(s) never downloaded, {last} among them; "
            f"each is named in the log and in {listed_in}"
        )


def classify_current_files(
    manifest: DataFrame, fetch_log: DataFrame, source_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``(current, classified)``: each expected station's current download,
    and every data line of those files with its values and reject reason."""
    current = expected_current_downloads(manifest, fetch_log)
    lines = lines_of_downloads(source_lines, current)
    return current, classify_lines(extract_data_lines(lines))


def ingest_observations(
    manifest: DataFrame, fetch_log: DataFrame, source_lines: DataFrame
) -> DataFrame:
    """Typed observations of every expected station's current download (lazy;
    nothing is written)."""
    return accepted(classify_current_files(manifest, fetch_log, source_lines)[1])


def load_status(manifest: DataFrame, current: DataFrame, classified: DataFrame) -> DataFrame:
    """Per expected station: loaded, current ``fetch_id``, accepted and
    rejected lines of that file (0 when not loaded or empty)."""
    counts = classified.groupBy("fetch_id").agg(
        F.count_if(F.col("reason").isNull()).alias("n_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
    )
    return (
        manifest.select("station")
        .join(current.select("station", "fetch_id"), "station", "left")
        .join(counts, "fetch_id", "left")
        .select(
            "station",
            F.col("fetch_id").isNotNull().alias("loaded"),
            "fetch_id",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        )
    )


def name_missing(missing: DataFrame) -> tuple[int, str | None, str]:
    """Name every station of ``missing`` in the log, read one partition at a
    time.  Returns how many there are, the last one, and where the list is."""
    listed = materialize(missing.select("station"), "missing-stations")
    total, last = 0, None
    for total, row in enumerate(listed.toLocalIterator(), start=1):
        last = row.station
        log.error("expected station never downloaded: %s", last)
    return total, last, listed.inputFiles()[0].rsplit("/", 1)[0] if total else ""


def require_complete(missing: DataFrame) -> None:
    """Raise ``IncompleteLoadError`` if ``missing`` has any station.

    Every station is named in the log first, and the error tells where the
    whole list is.
    """
    total, last, listed_in = name_missing(missing)
    if total:
        raise IncompleteLoadError(total, last, listed_in)


@dataclass
class IngestOutput:
    """Paths and readers of one load's output tables."""

    spark: SparkSession
    out_dir: str

    @property
    def lines_path(self) -> str:
        return f"{self.out_dir}/lines"

    def _lines(self) -> DataFrame:
        return self.spark.read.parquet(self.lines_path)

    def observations(self) -> DataFrame:
        return self._lines().filter(F.col("outcome") == "accepted").select(*PARSED_COLUMNS)

    def quarantine(self) -> DataFrame:
        return (
            self._lines()
            .filter(F.col("outcome") == "rejected")
            .select(*LINE_COLUMNS, "reason")
        )

    def load_status(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/load_status")

    def missing_stations(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/missing_stations")


def write_parsed_lines(classified: DataFrame, path: str) -> None:
    """Write accepted and rejected lines as two partitions of one dataset; the
    raw line is kept only for rejected lines."""
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    (
        classified.select(
            "station",
            "fetch_id",
            "line_no",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            "reason",
            *PARSED_COLUMNS[3:],
            outcome.alias("outcome"),
        )
        .write.partitionBy("outcome")
        .parquet(path)
    )


def run_ingest(
    spark: SparkSession,
    manifest: DataFrame,
    fetch_log: DataFrame,
    source_lines: DataFrame,
    out_dir: str,
) -> IngestOutput:
    """Load every expected station's current download into ``out_dir``.

    The load goes on past bad lines (they are quarantined) and past stations
    that never downloaded (they are listed in ``missing_stations`` and marked
    not loaded); call ``require_complete`` on the output to stop there.
    """
    out = IngestOutput(spark, out_dir)
    current, classified = classify_current_files(manifest, fetch_log, source_lines)
    write_parsed_lines(classified, out.lines_path)
    parsed = spark.read.parquet(out.lines_path)
    load_status(manifest, current, parsed).write.parquet(f"{out_dir}/load_status")
    never_loaded(manifest, fetch_log).write.parquet(f"{out_dir}/missing_stations")
    return out


__all__ = [
    "IncompleteLoadError",
    "IngestOutput",
    "classify_current_files",
    "ingest_observations",
    "load_status",
    "name_missing",
    "rejected",
    "require_complete",
    "run_ingest",
    "write_parsed_lines",
]
