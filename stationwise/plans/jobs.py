"""Ready-to-run jobs over a folder of station tables.

Each function takes a ``SparkSession`` and the folder holding
``station_manifest.parquet``, ``fetch_log.parquet``, ``source_lines.parquet``
and ``monthly_records.parquet``, and returns a DataFrame.  Jobs that must
write tables (the load, the quarantine, the merged records) write them into a
fresh folder under the session's checkpoint directory and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.operators import downloads, lines, observations
from stationwise.operators.extremes import extreme_rows
from stationwise.operators.station_names import match_station_names as match_names
from stationwise.plans import climate_trends, climate_zones, history, neighbours, quality, reports
from stationwise.plans.climate_report import climate_reports, report_table
from stationwise.plans.ingest import (
    IncompleteLoadError,
    classify_current_files,
    ingest_observations,
    load_status,
    name_missing,
    require_complete,
    run_ingest,
    write_parsed_lines,
)
from stationwise.plans.loaded_files import LoadedFiles
from stationwise.schema import MEASURES, OBSERVATION_COLUMNS, STATUS_OK
from stationwise.session import bounded_broadcast, materialize, new_output_dir
from stationwise.sources.tables import (
    read_fetch_log,
    read_manifest,
    read_monthly_records,
    read_source_lines,
)


def _records_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations.observations_from_records(read_monthly_records(spark, tables_dir))


def _load_inputs(spark: SparkSession, tables_dir: str):
    return (
        read_manifest(spark, tables_dir),
        read_fetch_log(spark, tables_dir),
        read_source_lines(spark, tables_dir),
    )


# ---------------------------------------------------------------- file lines


def extract_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every stored download (after the units line, no footer)."""
    return lines.extract_data_lines(read_source_lines(spark, tables_dir))


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned value tokens of every data line of every stored download."""
    return lines.normalize_tokens(lines.extract_data_lines(read_source_lines(spark, tables_dir)))


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observation of every valid data line of every stored download."""
    return lines.parse_observations(read_source_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every data line that fails to parse, over every download.

    All lines are parsed once and written as accepted and rejected partitions;
    the quarantine partition is returned.
    """
    classified = lines.classify_lines(
        lines.extract_data_lines(read_source_lines(spark, tables_dir))
    )
    out = new_output_dir(spark, "quarantine")
    write_parsed_lines(classified, out)
    return (
        spark.read.parquet(out)
        .filter(F.col("outcome") == "rejected")
        .select(*lines.LINE_COLUMNS, "reason")
    )


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines and downloads per station and reason, over all downloads."""
    return lines.reject_reason_summary(lines.rejected_lines(read_source_lines(spark, tables_dir)))


def download_structure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout of every stored download: marker, data lines, footer, rejects."""
    return lines.download_structure(read_source_lines(spark, tables_dir))


# ----------------------------------------------------------------- downloads


def latest_station_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ok download of each station and the number of lines it stored."""
    return downloads.latest_station_fetch(
        read_fetch_log(spark, tables_dir), read_source_lines(spark, tables_dir)
    )


def station_fetch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download reliability per station."""
    return downloads.fetch_history(read_fetch_log(spark, tables_dir))


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected stations whose latest attempt failed or never happened."""
    return downloads.refetch_plan(read_manifest(spark, tables_dir), read_fetch_log(spark, tables_dir))


def require_complete_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected stations that never loaded.  ``require_complete`` on this
    result raises, naming them, when it is not empty."""
    return downloads.never_loaded(read_manifest(spark, tables_dir), read_fetch_log(spark, tables_dir))


def unexpected_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations in the fetch log or earlier loads that are not expected."""
    manifest = read_manifest(spark, tables_dir).select("station")
    fetched = read_fetch_log(spark, tables_dir).select("station").distinct()
    loaded = read_monthly_records(spark, tables_dir).select("station").distinct()
    both = fetched.withColumn("in_fetch_log", F.lit(True)).join(
        loaded.withColumn("in_monthly_records", F.lit(True)), "station", "full"
    )
    return both.join(manifest, "station", "left_anti").select(
        "station",
        F.coalesce("in_fetch_log", F.lit(False)).alias("in_fetch_log"),
        F.coalesce("in_monthly_records", F.lit(False)).alias("in_monthly_records"),
    )


# ---------------------------------------------------------------- the load


def ingest_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load into a fresh folder and return its observations."""
    out = run_ingest(spark, *_load_inputs(spark, tables_dir), new_output_dir(spark, "ingest"))
    return out.observations()


def station_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expected station: loaded, current download, accepted and rejected lines."""
    manifest, fetch_log, source_lines = _load_inputs(spark, tables_dir)
    current, classified = classify_current_files(manifest, fetch_log, source_lines)
    return load_status(manifest, current, classified)


def ingested_rain_max_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's wettest month(s), from freshly ingested files."""
    obs = ingest_station_files(spark, tables_dir)
    return extreme_rows(
        obs.select("station", "line_no", "year", "month", "rain"), "rain", "max", by=["station"]
    )


def _trend(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(ingest_observations(*_load_inputs(spark, tables_dir)))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


station_temperature_trends = _trend(climate_trends.station_temperature_trends)
network_temperature_anomalies = _trend(climate_trends.network_temperature_anomalies)
drought_events = _trend(climate_trends.drought_events)


def rain_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly rain that each station must expect once in 10, 50 and 100 years."""
    return climate_trends.rain_return_levels(ingest_observations(*_load_inputs(spark, tables_dir)))


def network_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate by latitude band, decade and season, with every subtotal."""
    tables = _load_inputs(spark, tables_dir)
    return climate_trends.network_rollup(ingest_observations(*tables), tables[0])


def station_climate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations in six zones by the yearly course of temperature and rain."""
    obs = ingest_observations(*_load_inputs(spark, tables_dir))
    return climate_zones.climate_zones(climate_zones.climate_profiles(obs))


def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of each station-month over all downloads, and return
    the table; ``history.observations_as_of`` reads it as of any time."""
    out = new_output_dir(spark, "observation-history")
    history.observation_history(*_load_inputs(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def fill_missing_from_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every station's record without gaps, its missing values taken from
    the nearest station that has them, and return each value so filled."""
    tables = _load_inputs(spark, tables_dir)
    months = climate_trends.station_months(ingest_observations(*tables), *MEASURES)
    out = new_output_dir(spark, "completed-observations")
    neighbours.complete_records(months, tables[0]).write.parquet(out)
    return spark.read.parquet(out).select("station", "year", "month", F.inline("fills"))


def station_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each station was probably moved or re-equipped."""
    tables = _load_inputs(spark, tables_dir)
    return neighbours.station_breaks(climate_trends.mean_temperatures(ingest_observations(*tables)), tables[0])


def suspect_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the observations without the values that cannot be right, or
    hardly, and return those values."""
    out = new_output_dir(spark, "checked-observations")
    quality.mark_suspects(ingest_observations(*_load_inputs(spark, tables_dir))).write.parquet(out)
    return spark.read.parquet(out).select("station", "line_no", "year", "month", F.inline("suspects"))


def duplicate_station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each station, the other one whose record repeats most of its months."""
    obs = ingest_observations(*_load_inputs(spark, tables_dir))
    return quality.duplicate_series(materialize(climate_trends.station_months(obs, "max_temp", "min_temp", "rain"), "months"))


def match_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected station that each name in use most likely means."""
    manifest, fetch_log, records = (read(spark, tables_dir) for read in (read_manifest, read_fetch_log, read_monthly_records))
    used = manifest.select("station").union(fetch_log.select("station")).union(records.select("station"))
    return match_names(used, manifest)


def union_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of earlier typed loads and freshly ingested files."""
    records = _records_obs(spark, tables_dir).withColumn("origin", F.lit("records"))
    files = (
        ingest_observations(*_load_inputs(spark, tables_dir))
        .select(*OBSERVATION_COLUMNS)
        .withColumn("origin", F.lit("files"))
    )
    return records.unionByName(files)


def climate_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every expected station, stop if any failed, else write the
    thirteen climate reports.  Returns the run log: one row per report with
    its status, row count and location or the reason it was skipped, and one
    row of status ``missing`` for each station that never loaded."""
    out_dir = new_output_dir(spark, "climate-run")
    load = run_ingest(spark, *_load_inputs(spark, tables_dir), out_dir)
    missing = load.missing_stations()
    try:
        require_complete(missing)
    except IncompleteLoadError as stop:
        rows = [(name, "skipped", None, str(stop)) for name in reports.CLIMATE_REPORTS]
    else:
        rows = []
        found = materialize(climate_reports(load.observations()), "reports")
        for name in reports.CLIMATE_REPORTS:
            path = f"{out_dir}/reports/{name}"
            report_table(found, name).write.parquet(path)
            rows.append((name, "written", spark.read.parquet(path).count(), path))
    run_log = spark.createDataFrame(
        rows, "report string, status string, n_rows bigint, detail string"
    )
    return run_log.unionByName(
        missing.select(
            F.lit(None).cast("string").alias("report"),
            F.lit("missing").alias("status"),
            F.lit(None).cast("bigint").alias("n_rows"),
            F.col("station").alias("detail"),
        )
    )


def climate_report_loaded_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen climate reports over every station that loaded.  The
    others are named in the log and don't stop the run."""
    load = run_ingest(spark, *_load_inputs(spark, tables_dir), new_output_dir(spark, "climate-report"))
    name_missing(load.missing_stations())
    return climate_reports(load.observations())


# ------------------------------------------------------- earlier typed loads


def resolve_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier loads with the missing-value code turned into NULL."""
    return observations.resolve_missing_values(read_monthly_records(spark, tables_dir))


def merge_monthly_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row per station-month from the latest load and return it."""
    merged = observations.merge_revisions(read_monthly_records(spark, tables_dir))
    out = new_output_dir(spark, "monthly-merged")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def duplicate_observation_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-months recorded more than once, and whether the copies agree."""
    obs = observations.observations_from_records(
        read_monthly_records(spark, tables_dir), extra=("batch_id",)
    )
    return observations.duplicate_keys(obs)


def missing_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness per station: observations and how many lack each measure."""
    return observations.missing_value_counts(_records_obs(spark, tables_dir))


def station_record_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month of each station's record, its span and coverage."""
    return observations.record_span(_records_obs(spark, tables_dir))


def station_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months missing inside each station's record."""
    return observations.month_gaps(_records_obs(spark, tables_dir))


def monthly_records_vs_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-months where the merged earlier loads and the freshly ingested
    files disagree, or that only one side holds (stations on both sides)."""
    measures = list(OBSERVATION_COLUMNS[3:])
    key = ["station", "year", "month"]
    records = observations.calendar_months(
        observations.merge_revisions(read_monthly_records(spark, tables_dir))
    ).select(*OBSERVATION_COLUMNS)
    last_line = F.max(F.struct("line_no", *measures)).alias("w")
    files = (
        observations.calendar_months(ingest_observations(*_load_inputs(spark, tables_dir)))
        .groupBy(*key)
        .agg(last_line)
        .select(*key, *[F.col(f"w.{m}").alias(m) for m in measures])
    )
    # Each side is used twice (its stations, then the comparison): write once.
    records = materialize(records, "records-side")
    files = materialize(files, "files-side")
    shared = records.select("station").distinct().join(
        files.select("station").distinct(), "station", "inner"
    )
    records_side = records.join(shared, "station", "left_semi").select(
        *key, F.struct(*measures).alias("rec"), F.lit(True).alias("in_records")
    )
    files_side = files.join(shared, "station", "left_semi").select(
        *key, F.struct(*measures).alias("fil"), F.lit(True).alias("in_files")
    )
    j = records_side.join(files_side, key, "full")
    status = (
        F.when(F.col("in_files").isNull(), "records_only")
        .when(F.col("in_records").isNull(), "files_only")
        .when(~F.col("rec").eqNullSafe(F.col("fil")), "differs")
    )
    return j.select(*key, status.alias("status")).filter(F.col("status").isNotNull())


# ------------------------------------------------------------------ reports


def _report(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_records_obs(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


station_record_counts = _report(reports.station_record_counts)
longest_running_station = _report(reports.longest_running_station)
station_online_since = _report(reports.station_online_since)
may_mean_temp = _report(reports.may_mean_temp)
may_warmest_year = _report(reports.may_warmest_year)
may_coldest_year = _report(reports.may_coldest_year)
month_warmest_coldest_years = _report(reports.month_warmest_coldest_years)
rain_max_overall = _report(reports.rain_max_overall)
rain_min_overall = _report(reports.rain_min_overall)
rain_max_by_station = _report(reports.rain_max_by_station)
rain_min_by_station = _report(reports.rain_min_by_station)
sun_max_overall = _report(reports.sun_max_overall)
sun_min_overall = _report(reports.sun_min_overall)
sun_max_by_station = _report(reports.sun_max_by_station)
sun_min_by_station = _report(reports.sun_min_by_station)
measure_extreme_rows = _report(reports.measure_extreme_rows)
station_extremes_summary = _report(reports.station_extremes_summary)
overall_extremes_summary = _report(reports.overall_extremes_summary)
approx_rain_quantiles_by_station = _report(reports.rain_quantiles_by_station)
approx_stations_by_year = _report(reports.stations_by_year)


def _merged_report(fn):
    """A report that adds up or averages months: overlapping loads are merged
    first, so that a month loaded twice counts once."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(observations.merge_revisions(read_monthly_records(spark, tables_dir)))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


station_month_climatology = _merged_report(reports.station_month_climatology)
annual_station_totals = _merged_report(reports.annual_station_totals)
station_rank_by_year = _merged_report(reports.station_rank_by_year)


def observation_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that appeared or disappeared between each station's two latest ok
    downloads, compared as distinct value tuples (missing equals missing)."""
    pairs = downloads.two_latest_ok(read_fetch_log(spark, tables_dir))
    parsed = lines.parse_observations(
        downloads.lines_of_downloads(read_source_lines(spark, tables_dir), pairs)
    )
    tagged = parsed.join(bounded_broadcast(pairs.select("fetch_id", "role")), "fetch_id")
    cols = ["station", *OBSERVATION_COLUMNS[1:]]
    tagged = materialize(tagged.select("role", *cols).distinct(), "revision-tuples")
    current = tagged.filter(F.col("role") == "current").select(*cols)
    previous = tagged.filter(F.col("role") == "previous").select(*cols)
    added = current.subtract(previous).withColumn("change", F.lit("added"))
    removed = previous.subtract(current).withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("station", "change", *OBSERVATION_COLUMNS[1:])


# ------------------------------------------------------- incremental loads


def median_request_time(fetch_log: DataFrame) -> int | None:
    """The approximate median request time of ok downloads, in microseconds."""
    ok = fetch_log.filter(F.col("status") == STATUS_OK)
    return ok.select(F.percentile_approx(F.unix_micros("requested_at"), 0.5).alias("m")).first().m


def refresh_station_observations(
    spark: SparkSession, tables_dir: str, cutoff: int | None = None, root: str | None = None
) -> DataFrame:
    """Load the downloads before ``cutoff`` (microseconds; default: the median
    request time), then replace the rows of every station downloaded again, and
    return the observations.  Given the ``root`` of an earlier run, add what is newer."""
    manifest, fetch_log, source_lines = _load_inputs(spark, tables_dir)
    cutoff = cutoff if cutoff is not None else median_request_time(fetch_log)
    files = LoadedFiles(spark, root or new_output_dir(spark, "refreshed"), manifest)
    files.add_newer(fetch_log.filter(F.unix_micros("requested_at") < F.lit(cutoff)), source_lines)
    files.add_newer(fetch_log, source_lines)
    return files.observations()


def ingest_in_batches(
    spark: SparkSession, tables_dir: str, period: str = "quarter", root: str | None = None
) -> DataFrame:
    """Run the load one ``period`` of download time after the other and return
    the observations.  Given the ``root`` folder of a load that was stopped, go
    on with what it had not loaded."""
    manifest, fetch_log, source_lines = _load_inputs(spark, tables_dir)
    files = LoadedFiles(spark, root or new_output_dir(spark, "resumable-load"), manifest)
    files.add_in_batches(fetch_log, source_lines, period)
    return files.observations()
