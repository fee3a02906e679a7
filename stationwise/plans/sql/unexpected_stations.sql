WITH seen AS (
  SELECT station FROM fetch_log UNION SELECT station FROM monthly_records)
SELECT s.station,
       EXISTS (SELECT 1 FROM fetch_log f WHERE f.station = s.station) AS in_fetch_log,
       EXISTS (SELECT 1 FROM monthly_records r WHERE r.station = s.station) AS in_monthly_records
FROM seen s WHERE s.station NOT IN (SELECT station FROM station_manifest)
