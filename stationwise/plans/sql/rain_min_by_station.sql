WITH @records_observations@
SELECT o.station, o.year, o.month, o.rain
FROM obs o JOIN (SELECT station, min(rain) AS e FROM obs GROUP BY station) x
  ON o.station = x.station AND o.rain = x.e
