-- Largest daily rain per station, calendar year and season (December in its own year's DJF).
WITH rain AS (
  SELECT station_id, date,
         max(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99
                  THEN precipitation END) AS precipitation
  FROM rain_daily GROUP BY station_id, date)
SELECT station_id, CAST(year(date) AS INTEGER) AS year,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'DJF' WHEN month(date) IN (3, 4, 5) THEN 'MAM'
            WHEN month(date) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season,
       max(precipitation) AS seasonal_max
FROM rain WHERE precipitation IS NOT NULL GROUP BY ALL
