WITH @current_files@,
@line_grammar@,
top AS (SELECT station, max(rain) AS e FROM accepted GROUP BY station)
SELECT a.station, a.line_no, a.year, a.month, a.rain
FROM accepted a JOIN top t ON a.station = t.station AND a.rain IS NOT DISTINCT FROM t.e
