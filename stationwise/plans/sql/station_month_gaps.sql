WITH @records_observations@,
ym AS (SELECT DISTINCT station, year * 12 + month - 1 AS k FROM obs WHERE month BETWEEN 1 AND 12),
ends AS (SELECT station, min(k) AS lo, max(k) AS hi FROM ym GROUP BY station),
every AS (SELECT station, unnest(range(lo + 1, hi)) AS k FROM ends)
SELECT e.station, CAST(floor(e.k / 12) AS INTEGER) AS year, CAST(e.k % 12 + 1 AS INTEGER) AS month
FROM every e WHERE NOT EXISTS (SELECT 1 FROM ym WHERE ym.station = e.station AND ym.k = e.k)
