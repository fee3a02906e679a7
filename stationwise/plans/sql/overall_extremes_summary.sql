WITH @records_observations@,
long AS (
  SELECT station, year, month, 'max_temp' AS measure, max_temp AS value FROM obs
  UNION ALL SELECT station, year, month, 'min_temp', min_temp FROM obs
  UNION ALL SELECT station, year, month, 'air_frost', CAST(air_frost AS DOUBLE) FROM obs
  UNION ALL SELECT station, year, month, 'rain', rain FROM obs
  UNION ALL SELECT station, year, month, 'sun', sun FROM obs),
ext AS (SELECT measure, max(value) AS hi, min(value) AS lo FROM long GROUP BY measure)
SELECT l.measure, 'max' AS kind, l.station, l.year, l.month, l.value
FROM long l JOIN ext e ON l.measure = e.measure AND l.value IS NOT DISTINCT FROM e.hi
UNION ALL
SELECT l.measure, 'min' AS kind, l.station, l.year, l.month, l.value
FROM long l JOIN ext e ON l.measure = e.measure AND l.value = e.lo
