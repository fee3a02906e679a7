WITH @records_observations@
SELECT o.station, o.year, o.month, o.rain
FROM obs o JOIN (SELECT max(rain) AS e FROM obs) x ON o.rain IS NOT DISTINCT FROM x.e
