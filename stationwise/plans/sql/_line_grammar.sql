-- Line grammar over a CTE named file_lines(station, fetch_id, line_no, line):
-- stored copies removed, tokens, first units line per file, data lines, and
-- each data line classified with its reject reason and typed values.
stored AS (
  SELECT DISTINCT station, fetch_id, line_no, line FROM file_lines),
cleaned AS (
  SELECT *,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed_line,
         regexp_replace(
           replace(
             regexp_replace(
               regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' +', ',', 'g'),
               '[#*]', '', 'g'),
             '---', '-99999'),
           ',+$', '') AS joined
  FROM stored),
tokenized AS (
  SELECT station, fetch_id, line_no, line, trimmed_line,
         CASE WHEN joined = '' THEN []::VARCHAR[] ELSE string_split(joined, ',') END AS tokens
  FROM cleaned),
markers AS (
  SELECT fetch_id, min(line_no) AS marker_line_no
  FROM tokenized WHERE lower(tokens[2]) = 'degc' GROUP BY fetch_id),
data_lines AS (
  SELECT t.* FROM tokenized t JOIN markers m USING (fetch_id)
  WHERE t.line_no > m.marker_line_no AND lower(t.trimmed_line) <> 'site closed'),
checked AS (
  SELECT *, len(tokens) AS n,
         coalesce(regexp_full_match(tokens[1], '[+-]?[0-9]+') AND TRY_CAST(tokens[1] AS INTEGER) IS NOT NULL, false) AS ok1,
         coalesce(regexp_full_match(tokens[2], '[+-]?[0-9]+') AND TRY_CAST(tokens[2] AS INTEGER) IS NOT NULL, false) AS ok2,
         coalesce(regexp_full_match(tokens[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(tokens[3] AS DOUBLE) IS NOT NULL, false) AS ok3,
         coalesce(regexp_full_match(tokens[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(tokens[4] AS DOUBLE) IS NOT NULL, false) AS ok4,
         coalesce(regexp_full_match(tokens[5], '[+-]?[0-9]+') AND TRY_CAST(tokens[5] AS INTEGER) IS NOT NULL, false) AS ok5,
         coalesce(regexp_full_match(tokens[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(tokens[6] AS DOUBLE) IS NOT NULL, false) AS ok6,
         coalesce(regexp_full_match(tokens[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(tokens[7] AS DOUBLE) IS NOT NULL, false) AS ok7
  FROM data_lines),
classified AS (
  SELECT station, fetch_id, line_no, line,
         CASE WHEN n < 6 THEN 'too_few_fields'
              WHEN NOT (ok1 AND ok2 AND ok3 AND ok4 AND ok5 AND ok6 AND (n < 7 OR ok7)) THEN 'bad_number'
              WHEN TRY_CAST(tokens[1] AS INTEGER) = -99999 OR TRY_CAST(tokens[2] AS INTEGER) = -99999 THEN 'missing_key'
         END AS reason,
         TRY_CAST(tokens[1] AS INTEGER) AS year,
         TRY_CAST(tokens[2] AS INTEGER) AS month,
         nullif(TRY_CAST(tokens[3] AS DOUBLE), -99999) AS max_temp,
         nullif(TRY_CAST(tokens[4] AS DOUBLE), -99999) AS min_temp,
         nullif(TRY_CAST(tokens[5] AS INTEGER), -99999) AS air_frost,
         nullif(TRY_CAST(tokens[6] AS DOUBLE), -99999) AS rain,
         nullif(TRY_CAST(tokens[7] AS DOUBLE), -99999) AS sun
  FROM checked),
accepted AS (
  SELECT station, fetch_id, line_no, year, month, max_temp, min_temp, air_frost, rain, sun
  FROM classified WHERE reason IS NULL)
