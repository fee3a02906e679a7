WITH @current_files@,
@line_grammar@,
@station_months@,
observed AS (SELECT station, year * 12 + month - 1 AS m, max_temp, min_temp, air_frost::DOUBLE AS air_frost, rain, sun FROM station_months),
places AS (
  SELECT station, radians(latitude) AS lat, radians(longitude) AS lon FROM station_manifest
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND station IN (SELECT station FROM observed)),
distances AS (
  SELECT a.station, b.station AS donor,
         round(12742000 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))))::BIGINT AS distance_m
  FROM places a JOIN places b ON a.station <> b.station),
neighbours AS (SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY station ORDER BY distance_m, donor) <= 10),
record AS (
  SELECT s.station, s.m, o.* EXCLUDE (station, m)
  FROM (SELECT station, unnest(range(min(m), max(m) + 1)) AS m FROM observed GROUP BY station) s LEFT JOIN observed o ON o.station = s.station AND o.m = s.m),
present AS (UNPIVOT observed ON max_temp, min_temp, air_frost, rain, sun INTO NAME measure VALUE value),
missing AS (
  SELECT r.station, r.m, k.measure FROM record r
  CROSS JOIN (SELECT unnest(['max_temp', 'min_temp', 'air_frost', 'rain', 'sun']) AS measure) k
  ANTI JOIN present p ON p.station = r.station AND p.m = r.m AND p.measure = k.measure),
offers AS (
  SELECT x.station, x.m, x.measure, n.donor, n.distance_m, p.value
  FROM missing x JOIN neighbours n ON n.station = x.station JOIN present p ON p.station = n.donor AND p.m = x.m AND p.measure = x.measure
  QUALIFY row_number() OVER (PARTITION BY x.station, x.m, x.measure ORDER BY n.distance_m, n.donor) = 1)
SELECT x.station, (x.m // 12)::INT AS year, (x.m % 12 + 1)::INT AS month, x.measure, o.donor, o.distance_m, o.value
FROM missing x LEFT JOIN offers o ON o.station = x.station AND o.m = x.m AND o.measure = x.measure
