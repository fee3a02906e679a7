WITH @records_observations@
SELECT o.station, o.year, o.month, o.sun
FROM obs o JOIN (SELECT station, max(sun) AS e FROM obs GROUP BY station) x
  ON o.station = x.station AND o.sun IS NOT DISTINCT FROM x.e
