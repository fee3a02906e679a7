WITH file_lines AS (SELECT station, fetch_id, line_no, line FROM source_lines),
@line_grammar@
SELECT station, fetch_id, line_no, line FROM data_lines
