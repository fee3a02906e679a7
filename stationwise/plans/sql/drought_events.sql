WITH @current_files@,
@line_grammar@,
@station_months@,
rains AS (SELECT station, month, year * 12 + month - 1 AS m, rain FROM station_months WHERE rain IS NOT NULL),
totals AS (
  SELECT a.station, a.month, a.m, round(a.rain + b.rain + c.rain, 1) AS total
  FROM rains a JOIN rains b ON b.station = a.station AND b.m = a.m - 1
  JOIN rains c ON c.station = a.station AND c.m = a.m - 2
),
shares AS (
  SELECT t.station, t.m,
         (count(*) FILTER (o.total < t.total) + count(*) FILTER (o.total = t.total) / 2.0::DOUBLE) / count(*) AS share
  FROM totals t JOIN totals o ON o.station = t.station AND o.month = t.month
  GROUP BY t.station, t.m
),
dry AS (SELECT station, m, share, m - row_number() OVER (PARTITION BY station ORDER BY m) AS run FROM shares WHERE share <= 0.1)
SELECT station, (min(m) // 12)::INT AS start_year, (min(m) % 12 + 1)::INT AS start_month,
       (max(m) // 12)::INT AS end_year, (max(m) % 12 + 1)::INT AS end_month,
       count(*) AS n_months, min(share) AS lowest_share
FROM dry GROUP BY station, run
