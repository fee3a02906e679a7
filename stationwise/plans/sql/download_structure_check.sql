WITH file_lines AS (SELECT station, fetch_id, line_no, line FROM source_lines),
@line_grammar@,
per_file AS (
  SELECT fetch_id, max(station) AS station, count(DISTINCT line_no) AS n_lines,
         bool_or(lower(trimmed_line) = 'site closed') AS has_footer
  FROM tokenized GROUP BY fetch_id),
per_data AS (
  SELECT fetch_id, count(*) AS n_data_lines, count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
  FROM classified GROUP BY fetch_id)
SELECT p.fetch_id, p.station, p.n_lines, m.marker_line_no,
       coalesce(d.n_data_lines, 0) AS n_data_lines, p.has_footer, coalesce(d.n_rejected, 0) AS n_rejected
FROM per_file p LEFT JOIN markers m USING (fetch_id) LEFT JOIN per_data d USING (fetch_id)
