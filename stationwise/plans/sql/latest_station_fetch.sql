WITH cur AS (
  SELECT station, fetch_id, requested_at FROM (
    SELECT station, fetch_id, requested_at,
           row_number() OVER (PARTITION BY station ORDER BY requested_at DESC, fetch_id DESC) AS rn
    FROM fetch_log WHERE status = 'ok') WHERE rn = 1)
SELECT c.station, c.fetch_id, c.requested_at,
       (SELECT count(DISTINCT s.line_no) FROM source_lines s WHERE s.fetch_id = c.fetch_id) AS n_lines
FROM cur c
