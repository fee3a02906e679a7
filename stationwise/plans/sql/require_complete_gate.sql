SELECT station FROM station_manifest m
WHERE NOT EXISTS (SELECT 1 FROM fetch_log f WHERE f.station = m.station AND f.status = 'ok')
