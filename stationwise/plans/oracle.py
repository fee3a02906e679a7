"""DuckDB SQL stating the expected rows of the jobs with a fixed answer.

The statements live in ``sql/<job name>.sql`` beside the jobs and are written
independently of the Spark code (aggregate and join back instead of the
broadcast semi-joins, row_number instead of struct maxima), so the tests that
compare the two do not share logic.  Files whose names start with ``_`` hold
common table expressions that the statements include as ``@name@``.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("stationwise.plans") / "sql"
_PARTS = ("line_grammar", "current_files", "records_observations", "station_months")


def _text(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.startswith("--")).strip()


def expected_sql(name: str) -> str:
    """The DuckDB statement giving the expected rows of job ``name``."""
    sql = _text(name)
    for part in _PARTS:
        sql = sql.replace(f"@{part}@", _strip_comments(_text(f"_{part}")))
    return sql


def oracle_queries() -> dict[str, str]:
    """Every job with a stated answer, by name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in _SQL.iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: expected_sql(n) for n in names}
