WITH @current_files@,
@line_grammar@,
@station_months@,
comparable AS (SELECT * FROM station_months WHERE max_temp IS NOT NULL AND min_temp IS NOT NULL AND rain IS NOT NULL),
pairs AS (
  SELECT a.station, b.station AS twin, count(*) FILTER (a.max_temp = b.max_temp AND a.min_temp = b.min_temp AND a.rain = b.rain) AS n_equal, count(*) AS n_both
  FROM comparable a JOIN comparable b ON a.year = b.year AND a.month = b.month AND a.station <> b.station GROUP BY ALL),
best AS (SELECT * FROM pairs WHERE n_equal > 0 QUALIFY row_number() OVER (PARTITION BY station ORDER BY n_equal DESC, twin) = 1)
SELECT s.station, twin, coalesce(n_equal, 0) AS n_equal, coalesce(n_both, 0) AS n_both
FROM (SELECT DISTINCT station FROM station_months) s LEFT JOIN best b ON b.station = s.station
