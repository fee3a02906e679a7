WITH @records_observations@
SELECT station, year, month, count(*) AS n_rows,
       count(DISTINCT (max_temp, min_temp, air_frost, rain, sun)) AS n_versions,
       count(DISTINCT batch_id) AS n_batches
FROM obs GROUP BY station, year, month HAVING count(*) >= 2
