WITH @records_observations@
SELECT station, year, (max_temp + min_temp) / 2 AS average_temp
FROM obs WHERE month = 5 AND max_temp IS NOT NULL AND min_temp IS NOT NULL
