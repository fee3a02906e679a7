WITH @current_files@,
@line_grammar@,
counts AS (
  SELECT fetch_id, count(*) FILTER (WHERE reason IS NULL) AS n_rows,
         count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
  FROM classified GROUP BY fetch_id)
SELECT m.station, c.fetch_id IS NOT NULL AS loaded, c.fetch_id,
       coalesce(k.n_rows, 0) AS n_rows, coalesce(k.n_rejected, 0) AS n_rejected
FROM station_manifest m
LEFT JOIN current_download c ON c.station = m.station
LEFT JOIN counts k ON k.fetch_id = c.fetch_id
