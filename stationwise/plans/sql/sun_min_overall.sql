WITH @records_observations@
SELECT o.station, o.year, o.month, o.sun
FROM obs o JOIN (SELECT min(sun) AS e FROM obs) x ON o.sun = x.e
