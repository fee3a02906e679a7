WITH @current_files@,
@line_grammar@,
@station_months@,
placed AS (
  SELECT CASE WHEN m.latitude BETWEEN -90 AND 90 THEN (2 * floor(m.latitude / 2))::INT::VARCHAR ELSE 'unknown' END AS latitude_band,
         (s.year - ((s.year % 10) + 10) % 10)::VARCHAR AS decade,
         CASE WHEN s.month IN (12, 1, 2) THEN 'winter' WHEN s.month < 6 THEN 'spring' WHEN s.month < 9 THEN 'summer' ELSE 'autumn' END AS season,
         (s.max_temp + s.min_temp) / 2 AS mean_temp, s.rain, s.sun
  FROM station_months s JOIN station_manifest m ON m.station = s.station)
SELECT coalesce(latitude_band, 'all') AS latitude_band, coalesce(decade, 'all') AS decade, coalesce(season, 'all') AS season,
       count(*) AS n_observations, avg(mean_temp) AS mean_temp, avg(rain) AS rain, avg(sun) AS sun
FROM placed GROUP BY CUBE (latitude_band, decade, season) HAVING count(*) > 0
