WITH @records_observations@
SELECT o.station, o.year, o.month, o.sun
FROM obs o JOIN (SELECT max(sun) AS e FROM obs) x ON o.sun IS NOT DISTINCT FROM x.e
