WITH @records_observations@,
ym AS (SELECT station, year * 12 + month - 1 AS k FROM obs WHERE month BETWEEN 1 AND 12),
agg AS (SELECT station, min(k) AS lo, max(k) AS hi, count(DISTINCT k) AS months_present FROM ym GROUP BY station)
SELECT station, CAST(floor(lo / 12) AS INTEGER) AS first_year, CAST(lo % 12 + 1 AS INTEGER) AS first_month,
       CAST(floor(hi / 12) AS INTEGER) AS last_year, CAST(hi % 12 + 1 AS INTEGER) AS last_month,
       hi - lo + 1 AS span_months, months_present
FROM agg
