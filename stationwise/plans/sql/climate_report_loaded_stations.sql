WITH @current_files@,
@line_grammar@,
counts AS (SELECT station, count(*) AS n, min(year) AS since FROM accepted GROUP BY station),
may AS (SELECT DISTINCT station, year, (max_temp + min_temp) / 2 AS t FROM accepted
        WHERE month = 5 AND max_temp IS NOT NULL AND min_temp IS NOT NULL),
long AS (SELECT 'rain' AS measure, station, year, month, rain AS v FROM accepted
         UNION ALL SELECT 'sun', station, year, month, sun FROM accepted),
ranked AS (SELECT *,
  rank() OVER (PARTITION BY measure ORDER BY v DESC NULLS LAST) AS high,
  rank() OVER (PARTITION BY measure ORDER BY v NULLS LAST) AS low,
  rank() OVER (PARTITION BY measure, station ORDER BY v DESC NULLS LAST) AS own_high,
  rank() OVER (PARTITION BY measure, station ORDER BY v NULLS LAST) AS own_low FROM long)
SELECT 'station_record_counts' AS report, station, NULL::int AS year, NULL::int AS month, n::double AS value FROM counts
UNION ALL SELECT 'longest_running_station', station, NULL, NULL, n FROM counts WHERE n = (SELECT max(n) FROM counts)
UNION ALL SELECT 'station_online_since', station, since, NULL, n FROM counts
UNION ALL SELECT 'may_warmest_year', station, year, NULL, t FROM may QUALIFY rank() OVER (PARTITION BY station ORDER BY t DESC) = 1
UNION ALL SELECT 'may_coldest_year', station, year, NULL, t FROM may QUALIFY rank() OVER (PARTITION BY station ORDER BY t) = 1
UNION ALL SELECT measure || '_max_overall', station, year, month, v FROM ranked WHERE high = 1
UNION ALL SELECT measure || '_min_overall', station, year, month, v FROM ranked WHERE low = 1 AND v IS NOT NULL
UNION ALL SELECT measure || '_max_by_station', station, year, month, v FROM ranked WHERE own_high = 1
UNION ALL SELECT measure || '_min_by_station', station, year, month, v FROM ranked WHERE own_low = 1 AND v IS NOT NULL
