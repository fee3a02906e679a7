SELECT station, count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'not_found') AS n_not_found,
       count(*) FILTER (WHERE status = 'io_error') AS n_io_error,
       count(*) FILTER (WHERE status = 'timeout') AS n_timeout,
       min(requested_at) AS first_requested_at,
       max(requested_at) FILTER (WHERE status = 'ok') AS last_ok_at,
       coalesce(sum(n_bytes) FILTER (WHERE status = 'ok'), 0) AS ok_bytes
FROM fetch_log GROUP BY station
