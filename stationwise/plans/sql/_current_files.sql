-- Each expected station's current download (latest ok attempt, ties to the
-- greater fetch_id) and the stored lines of those downloads.
current_download AS (
  SELECT station, fetch_id, requested_at FROM (
    SELECT station, fetch_id, requested_at,
           row_number() OVER (PARTITION BY station ORDER BY requested_at DESC, fetch_id DESC) AS rn
    FROM fetch_log WHERE status = 'ok') WHERE rn = 1
    AND station IN (SELECT station FROM station_manifest)),
file_lines AS (
  SELECT station, fetch_id, line_no, line FROM source_lines
  WHERE fetch_id IN (SELECT fetch_id FROM current_download))
