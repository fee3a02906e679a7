-- Observations of earlier loads: known year and month, missing code as NULL.
obs AS (
  SELECT station, year, month,
         CASE WHEN max_temp <> -99999 THEN max_temp END AS max_temp,
         CASE WHEN min_temp <> -99999 THEN min_temp END AS min_temp,
         CASE WHEN air_frost <> -99999 THEN air_frost END AS air_frost,
         CASE WHEN rain <> -99999 THEN rain END AS rain,
         CASE WHEN sun <> -99999 THEN sun END AS sun,
         batch_id, loaded_at
  FROM monthly_records WHERE year <> -99999 AND month <> -99999)
