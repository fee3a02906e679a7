WITH @records_observations@
SELECT station, count(*) AS measures FROM obs GROUP BY station
