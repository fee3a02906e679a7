WITH @records_observations@
SELECT o.station, o.year, o.month, CAST(o.rain AS DOUBLE) AS value
FROM obs o JOIN (SELECT station, max(rain) AS e FROM obs GROUP BY station) x
  ON o.station = x.station AND o.rain IS NOT DISTINCT FROM x.e
