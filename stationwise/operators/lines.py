"""From stored file lines to typed observations and quarantined lines.

A file is the set of ``source_lines`` rows of one ``fetch_id``; a row stored
twice is counted once.  Data lines are those after the file's first units
line (second token ``degC``), minus the ``Site Closed`` footer.

Finding the units line is an aggregate (``min(line_no)`` of marker lines per
file, computed only over lines that can be markers) that is broadcast back to
the lines, so no step puts a whole file, or a busy station, into one task.
Stored copies are dropped with one shuffle on ``(fetch_id, line_no)`` after
preamble lines are gone, with map-side de-duplication first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.functions.line_grammar import (
    is_footer,
    is_marker,
    may_be_marker,
    observation_values,
    reject_reason,
    tokens,
    typed_tokens,
)
from stationwise.schema import PARSED_COLUMNS
from stationwise.session import bounded_broadcast

LINE_COLUMNS = ("station", "fetch_id", "line_no", "line")


def file_markers(lines: DataFrame) -> DataFrame:
    """``fetch_id, marker_line_no``: the first units line of each file that has one."""
    return (
        lines.filter(may_be_marker(F.col("line")))
        .select("fetch_id", "line_no", tokens(F.col("line")).alias("tokens"))
        .filter(is_marker(F.col("tokens")))
        .groupBy("fetch_id")
        .agg(F.min("line_no").alias("marker_line_no"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of each file, as often as they are stored: after the units
    line, without the footer."""
    markers = bounded_broadcast(file_markers(lines))
    data = lines.select(*LINE_COLUMNS).join(markers, "fetch_id").filter(
        (F.col("line_no") > F.col("marker_line_no")) & ~is_footer(F.col("line"))
    )
    return data.select(*LINE_COLUMNS)


def extract_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of each file: after the units line, without the footer.

    Input and output columns: ``station, fetch_id, line_no, line``; one row per
    ``(fetch_id, line_no)``.
    """
    # Rows equal in (fetch_id, line_no) are exact copies, so a distinct over
    # the four columns drops them; unlike dropDuplicates it needs no
    # aggregation buffer, so it stays a hash aggregate with map-side combine.
    return data_lines(lines).distinct()


def normalize_tokens(data_lines: DataFrame) -> DataFrame:
    """``station, fetch_id, line_no, tokens``: the cleaned tokens of each line."""
    return data_lines.select(
        "station", "fetch_id", "line_no", tokens(F.col("line")).alias("tokens")
    )


def classify_lines(data_lines: DataFrame) -> DataFrame:
    """Every data line with its typed values and ``reason`` (NULL when the
    line is a valid observation)."""
    tokenized = data_lines.select(*LINE_COLUMNS, tokens(F.col("line")).alias("tokens"))
    # The typed tokens come out of a one-row generator.  A filter on the
    # reason (accepted or rejected lines) can then not be pushed below it,
    # which would copy the whole tokenizing expression into the filter once
    # per token; this way every token is cleaned and typed exactly once.
    typed = tokenized.select(
        *LINE_COLUMNS, F.inline(F.array(F.struct(*typed_tokens(F.col("tokens")))))
    )
    return typed.select(*LINE_COLUMNS, reject_reason().alias("reason"), *observation_values())


def accepted(classified: DataFrame) -> DataFrame:
    """Typed observations of the lines that parsed."""
    return classified.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """Quarantined lines with the reason they were rejected."""
    return classified.filter(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def parse_observations(lines: DataFrame) -> DataFrame:
    """Typed observation rows of every valid data line in ``lines``."""
    return accepted(classify_lines(extract_data_lines(lines)))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every data line in ``lines`` that failed to parse, with the reason."""
    return rejected(classify_lines(extract_data_lines(lines)))


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines and distinct downloads per station and reason."""
    return rejects.groupBy("station", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("fetch_id").alias("n_downloads"),
    )


def download_structure(lines: DataFrame) -> DataFrame:
    """Layout of every stored download, before parsing at scale.

    One row per ``fetch_id``: its station, distinct lines, marker position,
    number of data lines, whether a footer appears, and rejected data lines.
    """
    once = lines.select(*LINE_COLUMNS).distinct()
    marked = classify_lines(once).join(bounded_broadcast(file_markers(lines)), "fetch_id", "left")
    footer = is_footer(F.col("line"))
    is_data = (F.col("line_no") > F.col("marker_line_no")) & ~footer
    return (
        marked.groupBy("fetch_id")
        .agg(
            F.max("station").alias("station"),
            F.count("line_no").alias("n_lines"),
            F.max("marker_line_no").cast("int").alias("marker_line_no"),
            F.count_if(is_data).alias("n_data_lines"),
            F.coalesce(F.bool_or(footer), F.lit(False)).alias("has_footer"),
            F.count_if(is_data & F.col("reason").isNotNull()).alias("n_rejected"),
        )
    )


__all__ = [
    "accepted",
    "classify_lines",
    "data_lines",
    "download_structure",
    "extract_data_lines",
    "file_markers",
    "normalize_tokens",
    "parse_observations",
    "reject_reason_summary",
    "rejected",
    "rejected_lines",
]
