WITH downloads AS (
  SELECT *, row_number() OVER s AS n, lead(requested_at) OVER s AS next_at FROM (
    SELECT station, requested_at, max(fetch_id) AS fetch_id FROM fetch_log
    WHERE status = 'ok' AND station IN (SELECT station FROM station_manifest) GROUP BY ALL)
  WINDOW s AS (PARTITION BY station ORDER BY requested_at)),
file_lines AS (SELECT station, fetch_id, line_no, line FROM source_lines WHERE fetch_id IN (SELECT fetch_id FROM downloads)),
@line_grammar@,
versions AS (
  SELECT a.* EXCLUDE (line_no), d.requested_at, d.n, d.next_at, row(max_temp, min_temp, air_frost, rain, sun) AS v
  FROM accepted a JOIN downloads d USING (fetch_id)
  QUALIFY row_number() OVER (PARTITION BY fetch_id, year, month ORDER BY line_no DESC) = 1),
marked AS (
  SELECT *, coalesce(lag(n) OVER m = n - 1 AND lag(v) OVER m IS NOT DISTINCT FROM v, false) AS goes_on
  FROM versions WINDOW m AS (PARTITION BY station, year, month ORDER BY n)),
runs AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY station, year, month ORDER BY n) AS run FROM marked)
SELECT station, year, month, min(requested_at) AS valid_from,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS valid_to, arg_min(fetch_id, n) AS fetch_id,
       first(max_temp) AS max_temp, first(min_temp) AS min_temp, first(air_frost) AS air_frost, first(rain) AS rain, first(sun) AS sun
FROM runs GROUP BY station, year, month, run
