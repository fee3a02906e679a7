WITH ordered AS (
  SELECT station, fetch_id, requested_at, status,
         row_number() OVER (PARTITION BY station ORDER BY requested_at DESC, fetch_id DESC) AS rn
  FROM fetch_log),
latest AS (SELECT station, status, requested_at FROM ordered WHERE rn = 1),
last_ok AS (SELECT station, min(rn) AS ok_rn FROM ordered WHERE status = 'ok' GROUP BY station),
failures AS (
  SELECT o.station, count(*) FILTER (WHERE l.ok_rn IS NULL OR o.rn < l.ok_rn) AS n
  FROM ordered o LEFT JOIN last_ok l USING (station) GROUP BY o.station)
SELECT m.station, la.status AS last_status, la.requested_at AS last_requested_at,
       coalesce(f.n, 0) AS failures_since_ok
FROM station_manifest m
LEFT JOIN latest la ON la.station = m.station
LEFT JOIN failures f ON f.station = m.station
WHERE la.status IS NULL OR la.status <> 'ok'
