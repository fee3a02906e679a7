"""Property: rendering observations as station-file lines (with flags,
missing marks and optional sunshine) and parsing them back is the identity."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationwise.operators.lines import parse_observations, rejected_lines

MARKER = "   yyyy  mm   tmax    tmin      af    rain     sun\n              degC    degC    days      mm   hours"

tenths = st.integers(min_value=-300, max_value=4000).map(lambda v: v / 10)
maybe = lambda s: st.one_of(st.none(), s)
row = st.tuples(
    st.integers(min_value=1700, max_value=2100),
    st.integers(min_value=1, max_value=13),
    maybe(tenths),
    maybe(tenths),
    maybe(st.integers(min_value=0, max_value=31)),
    maybe(tenths),
    maybe(tenths),
    st.sampled_from(["", "*", "#"]),
    st.booleans(),
    st.sampled_from(["   ", " ", ","]),
)


def render(r) -> str:
    year, month, tmax, tmin, af, rain, sun, flag, drop_sun, sep = r

    def cell(v):
        return "---" if v is None else f"{v}{flag}"

    cells = [str(year), str(month), cell(tmax), cell(tmin), cell(af), cell(rain)]
    if not (drop_sun and sun is None):
        cells.append(cell(sun))
    return "  " + sep.join(cells)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40))
def test_render_then_parse_is_identity(spark, rows):
    header = MARKER.split("\n")
    lines = ["Made-up station for the test"] + header + [render(r) for r in rows] + ["Site Closed"]
    df = spark.createDataFrame(
        [("st", 9, i + 1, l) for i, l in enumerate(lines)],
        "station string, fetch_id bigint, line_no int, line string",
    )
    assert rejected_lines(df).count() == 0
    got = sorted(
        (r.line_no - 4, r.year, r.month, r.max_temp, r.min_temp, r.air_frost, r.rain, r.sun)
        for r in parse_observations(df).collect()
    )
    want = [(i, *r[:7]) for i, r in enumerate(rows)]
    assert got == want
