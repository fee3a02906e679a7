WITH @records_observations@
SELECT station, count(*) AS n_rows,
       count(*) FILTER (WHERE max_temp IS NULL) AS missing_max_temp,
       count(*) FILTER (WHERE min_temp IS NULL) AS missing_min_temp,
       count(*) FILTER (WHERE air_frost IS NULL) AS missing_air_frost,
       count(*) FILTER (WHERE rain IS NULL) AS missing_rain,
       count(*) FILTER (WHERE sun IS NULL) AS missing_sun
FROM obs GROUP BY station
