WITH @records_observations@,
@current_files@,
@line_grammar@
SELECT station, year, month, max_temp, min_temp, air_frost, rain, sun, 'records' AS origin FROM obs
UNION ALL
SELECT station, year, month, max_temp, min_temp, air_frost, rain, sun, 'files' AS origin FROM accepted
