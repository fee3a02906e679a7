WITH @records_observations@,
counts AS (SELECT station, count(*) AS measures FROM obs GROUP BY station)
SELECT c.station, c.measures FROM counts c
JOIN (SELECT max(measures) AS e FROM counts) x ON c.measures = x.e
