-- One row per station-day of rain, masked, with its calendar year.
WITH rain AS (
  SELECT station_id, date,
         max(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99
                  THEN precipitation END) AS precipitation
  FROM rain_daily GROUP BY station_id, date)
SELECT station_id, date, precipitation, CAST(year(date) AS INTEGER) AS year FROM rain
