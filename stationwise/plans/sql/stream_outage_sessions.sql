-- Attempts between two ok ones share the number of ok attempts before them.
WITH attempts AS (
  SELECT DISTINCT station, fetch_id, requested_at, status IS NOT DISTINCT FROM 'ok' AS ok FROM fetch_log),
counted AS (
  SELECT *, coalesce(sum(ok::int) OVER (PARTITION BY station ORDER BY requested_at, fetch_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM attempts)
SELECT station,
       arg_min(fetch_id, (requested_at, fetch_id)) FILTER (NOT ok) AS first_fetch_id,
       min(requested_at) FILTER (NOT ok) AS started_at,
       max(requested_at) FILTER (NOT ok) AS last_failed_at,
       count(*) FILTER (NOT ok) AS n_failed,
       max(requested_at) FILTER (ok) AS recovered_at
FROM counted GROUP BY station, run HAVING count(*) FILTER (NOT ok) > 0
