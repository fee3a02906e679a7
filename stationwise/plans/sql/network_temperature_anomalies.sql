WITH @current_files@,
@line_grammar@,
@station_months@,
temps AS (SELECT station, year, month, (max_temp + min_temp) / 2 AS t FROM station_months),
anomalies AS (
  SELECT year, month, t - (
    SELECT CASE WHEN count(b.t) >= 24 THEN avg(b.t) END FROM temps b
    WHERE b.station = a.station AND b.month = a.month AND b.year BETWEEN 1991 AND 2020
  ) AS d FROM temps a
)
SELECT year, month, count(d) AS n_stations, avg(d) AS anomaly
FROM anomalies GROUP BY year, month HAVING count(d) > 0
