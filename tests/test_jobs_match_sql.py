"""Every job with a stated answer returns exactly the rows of its DuckDB SQL,
on the smallest scale and on the copy with nulls, repeats and repeated keys."""

import pytest

from data_location import data_root
from compare import assert_same_rows
from stationwise.plans import jobs
from stationwise.plans.oracle import oracle_queries

# Averages of averages, whose last digits depend on the order of the rows.
ROUNDED = {"station_temperature_trends": 7, "network_temperature_anomalies": 7, "rain_return_levels": 7, "network_rollup": 9}
CASES = sorted(n for n in oracle_queries() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, name, folder):
    tables = str(data_root() / folder)
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, oracle_queries()[name], ROUNDED.get(name))
