WITH ranked AS (
  SELECT station, fetch_id,
         row_number() OVER (PARTITION BY station ORDER BY requested_at DESC, fetch_id DESC) AS rn
  FROM fetch_log WHERE status = 'ok'),
pairs AS (
  SELECT station, fetch_id, CASE WHEN rn = 1 THEN 'current' ELSE 'previous' END AS role
  FROM ranked WHERE rn <= 2 AND station IN (SELECT station FROM ranked WHERE rn = 2)),
file_lines AS (
  SELECT station, fetch_id, line_no, line FROM source_lines WHERE fetch_id IN (SELECT fetch_id FROM pairs)),
@line_grammar@,
tuples AS (
  SELECT DISTINCT a.station, p.role, year, month, max_temp, min_temp, air_frost, rain, sun
  FROM accepted a JOIN pairs p USING (fetch_id)),
cur AS (SELECT * EXCLUDE (role) FROM tuples WHERE role = 'current'),
prev AS (SELECT * EXCLUDE (role) FROM tuples WHERE role = 'previous')
SELECT station, 'added' AS change, * EXCLUDE (station) FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev)
UNION ALL
SELECT station, 'removed' AS change, * EXCLUDE (station) FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur)
