-- Linear 0.95-quantile of each station's valid daily rain, with its caption.
WITH rain AS (
  SELECT station_id, date,
         max(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99
                  THEN precipitation END) AS precipitation
  FROM rain_daily GROUP BY station_id, date),
t AS (SELECT station_id, quantile_cont(precipitation, 0.95) AS threshold, count(*) AS n_days
      FROM rain WHERE precipitation IS NOT NULL GROUP BY station_id)
SELECT station_id, 0.95 AS q, threshold, n_days,
       'POT Exceedances (> 95ᵗʰ pct = ' || printf('%.1f', threshold) || ' mm)' AS caption
FROM t
