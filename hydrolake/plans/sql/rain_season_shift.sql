-- Mean daily rain per station and season in 2001-2010 and 2011-2020, and the change.
WITH rain AS (
  SELECT station_id, date, max(precipitation) AS precipitation FROM rain_daily
  WHERE precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99 GROUP BY ALL),
days AS (
  SELECT station_id, precipitation, year(date) <= 2010 AS early,
         CASE WHEN month(date) IN (12, 1, 2) THEN 'DJF' WHEN month(date) IN (3, 4, 5) THEN 'MAM'
              WHEN month(date) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season
  FROM rain WHERE year(date) BETWEEN 2001 AND 2020)
SELECT station_id, season, count(*) FILTER (early) AS early_days, avg(precipitation) FILTER (early) AS early_mean,
       count(*) FILTER (NOT early) AS late_days, avg(precipitation) FILTER (NOT early) AS late_mean,
       late_mean - early_mean AS change
FROM days GROUP BY ALL
