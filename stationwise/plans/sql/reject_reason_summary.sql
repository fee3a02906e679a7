WITH file_lines AS (SELECT station, fetch_id, line_no, line FROM source_lines),
@line_grammar@
SELECT station, reason, count(*) AS n_lines, count(DISTINCT fetch_id) AS n_downloads
FROM classified WHERE reason IS NOT NULL GROUP BY station, reason
