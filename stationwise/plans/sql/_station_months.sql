-- One row for each month of a station: the greatest line of its current file.
station_months AS (
  SELECT * FROM accepted WHERE month BETWEEN 1 AND 12
  QUALIFY row_number() OVER (PARTITION BY station, year, month ORDER BY line_no DESC) = 1
)
