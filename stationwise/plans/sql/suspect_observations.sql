WITH @current_files@,
@line_grammar@,
obs AS (SELECT * FROM accepted WHERE month BETWEEN 1 AND 12),
days AS (SELECT *, day(last_day(make_date(greatest(year, 1), month, 1))) AS days FROM obs),
long AS (
  SELECT station, line_no, year, month, 'max_temp' AS measure, max_temp AS value, min_temp > max_temp AS wrong FROM obs
  UNION ALL SELECT station, line_no, year, month, 'min_temp', min_temp, min_temp > max_temp FROM obs
  UNION ALL SELECT station, line_no, year, month, 'air_frost', air_frost, air_frost < 0 OR air_frost > days FROM days
  UNION ALL SELECT station, line_no, year, month, 'rain', rain, rain < 0 FROM obs
  UNION ALL SELECT station, line_no, year, month, 'sun', sun, sun < 0 FROM obs),
middles AS (SELECT *, median(value) OVER (PARTITION BY station, month, measure) AS m FROM long WHERE value IS NOT NULL),
spreads AS (SELECT *, median(abs(value - m)) OVER (PARTITION BY station, month, measure) AS s FROM middles)
SELECT station, line_no, year, month, measure, value, CASE WHEN wrong THEN 'impossible' ELSE 'unusual' END AS reason
FROM spreads WHERE wrong OR (measure <> 'air_frost' AND s > 0 AND round(abs(value - m), 3) > round(10 * s, 3))
