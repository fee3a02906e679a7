WITH @current_files@,
@line_grammar@,
@station_months@,
maxima AS (SELECT station, year, max(rain) AS x FROM station_months GROUP BY station, year HAVING count(rain) = 12),
fit AS (
  SELECT station, count(*) AS n, avg(x) AS m, avg(x * below) / nullif(count(*) - 1, 0) AS b
  FROM (SELECT station, x, row_number() OVER (PARTITION BY station ORDER BY x) - 1 AS below FROM maxima) GROUP BY station),
gumbel AS (SELECT station, n, (2 * b - m) / ln(2) AS scale, m - 0.5772156649::DOUBLE * (2 * b - m) / ln(2) AS location FROM fit)
SELECT station, n AS n_years, location - scale * ln(-ln(0.9::DOUBLE)) AS level_10,
       location - scale * ln(-ln(0.98::DOUBLE)) AS level_50, location - scale * ln(-ln(0.99::DOUBLE)) AS level_100
FROM gumbel
