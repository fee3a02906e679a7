"""Line-by-line parsing rules, one case per rule, and file-level cases."""

import pytest
from pyspark.sql import Row

from stationwise.operators.lines import (
    classify_lines,
    extract_data_lines,
    normalize_tokens,
    parse_observations,
    rejected_lines,
)

MARKER = "              degC    degC    days      mm   hours"

# (line, expected values or reject reason); values are
# (year, month, max_temp, min_temp, air_frost, rain, sun).
CASES = [
    ("   1961   1    6.5    1.2    7    80.1    50.2", (1961, 1, 6.5, 1.2, 7, 80.1, 50.2)),
    ("1961 2 7.0* 2.0* 3* 60.0* 70.5#", (1961, 2, 7.0, 2.0, 3, 60.0, 70.5)),
    ("1961 3 --- --- --- --- ---", (1961, 3, None, None, None, None, None)),
    ("1961 4 11.0 -0.5 1 40.0", (1961, 4, 11.0, -0.5, 1, 40.0, None)),
    ("1961 5 15.0 7.0 0 30.0 200.0 Provisional", (1961, 5, 15.0, 7.0, 0, 30.0, 200.0)),
    ("1961 6 18.0 9.0 0 20.0 Provisional", "bad_number"),
    ("1961 7 19.0 11.0 0 25.0$ 180.0", "bad_number"),
    ("1961 8 19.0 11.0 3.0 25.0 180.0", "bad_number"),
    ("1961 9 17.0 * 9.0 0 50.0 120.0", "bad_number"),
    ("1961 10 13.0 6.0 0 70.0 *", (1961, 10, 13.0, 6.0, 0, 70.0, None)),
    ("1961,11,9.0,3.0,4,90.0,60.0", (1961, 11, 9.0, 3.0, 4, 90.0, 60.0)),
    ("1961 13 9.0 3.0 4 90.0 60.0", (1961, 13, 9.0, 3.0, 4, 90.0, 60.0)),
    ("1962 1 -99999 3.0 4 9.0 60.0", (1962, 1, None, 3.0, 4, 9.0, 60.0)),
    ("1962 2 9.0 3.0 4 ---- 60.0", "bad_number"),
    ("--- 3 9.0 3.0 4 90.0 60.0", "missing_key"),
    ("1962 4 NaN 3.0 4 90.0 60.0", "bad_number"),
    ("1962 5 9.0 3.0", "too_few_fields"),
    ("", "too_few_fields"),
    ("Closed", "too_few_fields"),
    ("degC degC days mm hours", "too_few_fields"),
    ("1962 6 Infinity 3.0 4 90.0 60.0", "bad_number"),
    ("1962\t7\t9.0\t3.0\t4\t90.0\t60.0", "too_few_fields"),
    ("1962 8 9.0 3.0 2147483648 90.0 60.0", "bad_number"),
    ("1962 9 .5 +3. 4 1e2 60.0\r", (1962, 9, 0.5, 3.0, 4, 100.0, 60.0)),
    # A number ends where its token ends, not before a line break in it.
    ("1962 9 9.0\r 3.0 4 90.0 60.0", "bad_number"),
    # A non-breaking space is not trimmed, so the last token is not a number.
    ("1962 10 9.0 3.0 4 90.0 60.0\u00a0", "bad_number"),
    ("1962 , 11 9.0 3.0 4 90.0 60.0", "bad_number"),
]


def _file(spark, body, fetch_id=1, station="alpha"):
    rows = [Row(station=station, fetch_id=fetch_id, line_no=i + 1, line=l) for i, l in enumerate(body)]
    return spark.createDataFrame(rows, "station string, fetch_id bigint, line_no int, line string")


@pytest.fixture(scope="module")
def classified(spark):
    body = ["Alpha station", "1900 1 1.0 1.0 1 1.0 1.0", MARKER] + [c[0] for c in CASES]
    out = classify_lines(extract_data_lines(_file(spark, body))).collect()
    return {r.line_no: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line_case(classified, i):
    line, expected = CASES[i]
    row = classified[i + 4]
    assert row.line == line
    if isinstance(expected, str):
        assert row.reason == expected
    else:
        assert row.reason is None
        got = (row.year, row.month, row.max_temp, row.min_temp, row.air_frost, row.rain, row.sun)
        assert got == expected


def test_preamble_and_marker_are_not_data(classified):
    assert min(classified) == 4


def test_tokens(spark):
    body = [MARKER, "  1961  2 7.0* ---  3 ,, ", "", "a,,b", "x # y"]
    toks = {r.line_no: r.tokens for r in normalize_tokens(extract_data_lines(_file(spark, body))).collect()}
    assert toks[2] == ["1961", "2", "7.0", "-99999", "3"]
    assert toks[3] == []
    assert toks[4] == ["a", "", "b"]
    assert toks[5] == ["x", "", "y"]


def test_footer_is_skipped_but_later_lines_kept(spark):
    body = [MARKER, "1962 1 9.0 3.0 4 90.0 60.0", "Site Closed", "  site closed  ",
            "Site  Closed", "1962 6 9.0 3.0 4 90.0 60.0"]
    data = {r.line_no: r.line for r in extract_data_lines(_file(spark, body)).collect()}
    assert sorted(data) == [2, 5, 6]


def test_file_without_marker_gives_nothing(spark):
    body = ["Beta", "1962 1 9.0 3.0 4 90.0 60.0", "yyyy mm tmax"]
    assert extract_data_lines(_file(spark, body)).count() == 0


def test_first_marker_wins_and_later_marker_is_a_data_line(spark):
    body = ["Gamma", "   x  DEGC  ", "1962 1 9.0 3.0 4 90.0 60.0", MARKER]
    rows = {r.line_no: r.reason for r in classify_lines(extract_data_lines(_file(spark, body))).collect()}
    assert rows == {3: None, 4: "too_few_fields"}


def test_flag_inside_unit_word_still_marks(spark):
    body = ["Delta", "mm de#g*C", "1962 1 9.0 3.0 4 90.0 60.0"]
    assert [r.line_no for r in extract_data_lines(_file(spark, body)).collect()] == [3]


def test_stored_copies_count_once_and_accepted_plus_rejected_is_all(spark):
    body = [MARKER] + [c[0] for c in CASES]
    once = _file(spark, body)
    twice = once.unionByName(once)
    accepted = parse_observations(twice)
    rejects = rejected_lines(twice)
    assert accepted.count() + rejects.count() == len(CASES)
    assert accepted.join(rejects, ["fetch_id", "line_no"]).count() == 0
    assert sorted(accepted.collect()) == sorted(parse_observations(once).collect())
