WITH @records_observations@,
means AS (SELECT station, month, year, (max_temp + min_temp) / 2 AS mean_temp
          FROM obs WHERE max_temp IS NOT NULL AND min_temp IS NOT NULL),
ext AS (SELECT station, month, max(mean_temp) AS hi, min(mean_temp) AS lo FROM means GROUP BY station, month)
SELECT DISTINCT m.station, m.month, 'warmest' AS kind, m.year, m.mean_temp
FROM means m JOIN ext e ON m.station = e.station AND m.month = e.month AND m.mean_temp = e.hi
UNION ALL
SELECT DISTINCT m.station, m.month, 'coldest' AS kind, m.year, m.mean_temp
FROM means m JOIN ext e ON m.station = e.station AND m.month = e.month AND m.mean_temp = e.lo
