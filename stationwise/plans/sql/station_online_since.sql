WITH @records_observations@
SELECT station, min(year) AS online_since, count(*) AS measures FROM obs GROUP BY station
