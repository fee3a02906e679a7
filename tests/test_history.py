"""Observations as they stood at a time equal a load of the downloads so far."""

import pytest
from pyspark.sql import functions as F

from data_location import data_root
from stationwise.plans import jobs
from stationwise.plans.history import observation_history


@pytest.mark.parametrize("months", [["a", "a", None, "a", "b", "b"]])
def test_a_month_that_returns_starts_anew(spark, months):
    # Invented downloads of one station, one a day; None is an empty file.
    log = spark.createDataFrame([(i, "x", f"2024-01-0{i + 1}", "ok") for i in range(len(months))], "fetch_id long, station string, at string, status string")
    log = log.select("fetch_id", "station", F.col("at").cast("timestamp").alias("requested_at"), "status")
    value = {"a": "1.0", "b": "2.0"}
    files = [(i, "x", n, line) for i, m in enumerate(months) if m for n, line in [(1, "yyyy degC"), (2, f"2000 1 {value[m]} 0.0 0 5.0")]]
    lines = spark.createDataFrame(files, "fetch_id long, station string, line_no int, line string")
    found = observation_history(spark.createDataFrame([("x",)], "station string"), log, lines).orderBy("valid_from")
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.fetch_id, r.max_temp) for r in found.collect()]
    assert got == [(1, 3, 0, 1.0), (4, 5, 3, 1.0), (5, None, 4, 2.0)]


def test_values_cross_the_network_once(spark):
    history = observation_history(*jobs._load_inputs(spark, str(data_root() / "sf0.001")))
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
