WITH ordered AS (
  SELECT station, status, requested_at,
         row_number() OVER (PARTITION BY station ORDER BY requested_at DESC, fetch_id DESC) AS rn
  FROM fetch_log)
SELECT o.station, o.status AS last_status, o.requested_at AS last_requested_at,
       (SELECT bool_or(f.status = 'ok') FROM fetch_log f WHERE f.station = o.station) AS ever_ok,
       (SELECT count(*) FROM fetch_log f WHERE f.station = o.station) AS n_attempts
FROM ordered o WHERE rn = 1
