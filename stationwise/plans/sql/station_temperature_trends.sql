WITH @current_files@,
@line_grammar@,
@station_months@,
years AS (
  SELECT station, year, avg((max_temp + min_temp) / 2) AS temp FROM station_months
  GROUP BY station, year HAVING count(max_temp + min_temp) = 12
)
SELECT station, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
       avg(temp) AS mean_temp,
       CASE WHEN count(*) > 1 THEN 10 * covar_pop(temp, year) / var_pop(year) END AS trend_per_decade
FROM years GROUP BY station
