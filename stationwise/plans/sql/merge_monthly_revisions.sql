WITH @records_observations@
SELECT station, year, month, max_temp, min_temp, air_frost, rain, sun, batch_id, loaded_at FROM (
  SELECT *, row_number() OVER (
           PARTITION BY station, year, month
           ORDER BY loaded_at DESC, batch_id DESC, max_temp DESC NULLS LAST, min_temp DESC NULLS LAST,
                    air_frost DESC NULLS LAST, rain DESC NULLS LAST, sun DESC NULLS LAST) AS rn
  FROM obs) WHERE rn = 1
