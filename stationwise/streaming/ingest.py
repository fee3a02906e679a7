"""The continuous load: files and their log entries as they land.

Both streams only append, through Spark's file sink, which writes every row
exactly once whatever happens between two runs.  What a line or a log entry
means for a station is worked out by ``LoadedFiles`` when the tables are read,
so nothing depends on the order in which they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.functions.line_grammar import may_be_rejected
from stationwise.plans.loaded_files import LoadedFiles, download_rows, parsed_lines

from .sources import run_to_end


def load_lines(files: LoadedFiles, source_lines: DataFrame, checkpoint: str) -> None:
    """Parse the lines that have landed since the last run."""
    writer = parsed_lines(source_lines).writeStream.format("parquet")
    run_to_end(writer.option("path", files.lines_path), checkpoint)


def load_rejected_lines(files: LoadedFiles, source_lines: DataFrame, checkpoint: str) -> None:
    """``load_lines`` for a quarantine alone: lines that plainly parse are left
    out, so ``files`` then knows every rejected line but not all observations."""
    load_lines(files, source_lines.where(may_be_rejected(F.col("line"))), checkpoint)


def load_downloads(files: LoadedFiles, fetch_log: DataFrame, checkpoint: str) -> None:
    """Note the downloads that have landed since the last run."""
    writer = download_rows(fetch_log).writeStream.format("parquet")
    run_to_end(writer.option("path", files.downloads_path), checkpoint)
