-- First and last year with valid rain per station, with its caption.
WITH rain AS (
  SELECT station_id, date,
         max(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99
                  THEN precipitation END) AS precipitation
  FROM rain_daily GROUP BY station_id, date),
s AS (SELECT station_id, CAST(min(year(date)) AS INTEGER) AS start_year, CAST(max(year(date)) AS INTEGER) AS end_year
      FROM rain WHERE precipitation IS NOT NULL GROUP BY station_id)
SELECT station_id, start_year, end_year,
       'Period: ' || CAST(start_year AS VARCHAR) || '–' || CAST(end_year AS VARCHAR) AS caption
FROM s
