WITH @records_observations@,
may AS (SELECT station, year, (max_temp + min_temp) / 2 AS average_temp
        FROM obs WHERE month = 5 AND max_temp IS NOT NULL AND min_temp IS NOT NULL),
top AS (SELECT station, min(average_temp) AS e FROM may GROUP BY station)
SELECT DISTINCT m.station, m.year, m.average_temp
FROM may m JOIN top t ON m.station = t.station AND m.average_temp = t.e
