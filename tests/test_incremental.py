"""Laws of the incremental load: a refresh equals the full load for any
cutoff, re-applying it changes nothing, and a load stopped in a batch
and restarted ends exactly as one uninterrupted run."""

import os

import pytest
from pyspark.sql import functions as F

from data_location import data_root
from stationwise.plans.ingest import classify_current_files, ingest_observations, load_status
from stationwise.operators.lines import rejected
from stationwise.plans.loaded_files import LoadedFiles
from stationwise.sources.tables import read_fetch_log, read_manifest, read_source_lines


@pytest.fixture(scope="module")
def tables(spark):
    d = str(data_root() / "odd")
    return read_manifest(spark, d), read_fetch_log(spark, d), read_source_lines(spark, d)


def bag(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("cutoff", ["2024-03-01 00:00:00", "2024-10-15 12:00:00"])
def test_refresh_equals_full_load_and_is_idempotent(spark, scratch, tables, cutoff):
    manifest, fetch_log, source_lines = tables
    files = LoadedFiles(spark, f"{scratch}/loaded", manifest)
    before = fetch_log.where(F.col("requested_at") < F.lit(cutoff).cast("timestamp"))
    assert files.add_newer(before, source_lines) == (ingest_observations(manifest, before, source_lines).count() > 0)
    assert bag(files.observations()) == bag(ingest_observations(manifest, before, source_lines))
    assert files.add_newer(fetch_log, source_lines)
    assert bag(files.observations()) == bag(ingest_observations(*tables))
    n_lines = spark.read.parquet(files.lines_path).count()
    assert not files.add_newer(fetch_log, source_lines)
    assert not files.add_newer(before, source_lines)  # older downloads that come late
    assert spark.read.parquet(files.lines_path).count() == n_lines
    assert bag(files.observations()) == bag(ingest_observations(*tables))


@pytest.mark.parametrize("batches", [0, 1])
def test_resume_after_stop_equals_one_run(spark, scratch, tables, batches):
    """The load stops after some batches, with the next one's lines written."""
    manifest, fetch_log, source_lines = tables
    files = LoadedFiles(spark, f"{scratch}/resumable", manifest)
    assert files.add_in_batches(fetch_log, source_lines, "quarter", most=batches) == batches
    seen = bag(files.observations())
    files.append_lines(files.next_batch(fetch_log, "quarter"), source_lines)
    assert bag(files.observations()) == seen
    again = LoadedFiles(spark, f"{scratch}/resumable", manifest)
    assert again.add_in_batches(fetch_log, source_lines, "quarter") > 0
    assert again.next_batch(fetch_log, "quarter") is None
    current, classified = classify_current_files(manifest, fetch_log, source_lines)
    assert bag(again.observations()) == bag(ingest_observations(*tables))
    assert bag(again.quarantine()) == bag(rejected(classified))
    assert bag(again.load_status()) == bag(load_status(manifest, current, classified))


def test_nothing_to_load(spark, scratch, tables):
    manifest, fetch_log, source_lines = (t.limit(0) for t in tables)
    files = LoadedFiles(spark, f"{scratch}/empty", manifest)
    assert not files.add_newer(fetch_log, source_lines)
    assert files.add_in_batches(fetch_log, source_lines) == 0
    assert files.observations().collect() == files.load_status().collect() == []


def test_parsed_lines_are_written_without_sorting_them(spark, scratch, tables):
    """Folders by outcome would need each task's lines sorted in memory."""
    manifest, fetch_log, source_lines = tables
    files = LoadedFiles(spark, f"{scratch}/plain", manifest)
    assert files.add_newer(fetch_log, source_lines)
    assert not [name for name in os.listdir(files.lines_path) if "=" in name]
