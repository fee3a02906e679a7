WITH @records_observations@,
@current_files@,
@line_grammar@,
merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY station, year, month
             ORDER BY loaded_at DESC, batch_id DESC, max_temp DESC NULLS LAST, min_temp DESC NULLS LAST,
                      air_frost DESC NULLS LAST, rain DESC NULLS LAST, sun DESC NULLS LAST) AS rn
    FROM obs) WHERE rn = 1 AND month BETWEEN 1 AND 12),
files AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station, year, month ORDER BY line_no DESC) AS rn
    FROM accepted WHERE month BETWEEN 1 AND 12) WHERE rn = 1),
shared AS (SELECT station FROM merged INTERSECT SELECT station FROM files),
l AS (SELECT * FROM merged WHERE station IN (SELECT station FROM shared)),
r AS (SELECT * FROM files WHERE station IN (SELECT station FROM shared))
SELECT coalesce(l.station, r.station) AS station, coalesce(l.year, r.year) AS year,
       coalesce(l.month, r.month) AS month,
       CASE WHEN r.station IS NULL THEN 'records_only'
            WHEN l.station IS NULL THEN 'files_only'
            ELSE 'differs' END AS status
FROM l FULL JOIN r ON l.station = r.station AND l.year = r.year AND l.month = r.month
WHERE l.station IS NULL OR r.station IS NULL
   OR l.max_temp IS DISTINCT FROM r.max_temp OR l.min_temp IS DISTINCT FROM r.min_temp
   OR l.air_frost IS DISTINCT FROM r.air_frost OR l.rain IS DISTINCT FROM r.rain
   OR l.sun IS DISTINCT FROM r.sun
