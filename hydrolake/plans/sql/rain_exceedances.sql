-- Station-days with rain strictly above the station's linear 0.95-quantile.
WITH rain AS (
  SELECT station_id, date,
         max(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99
                  THEN precipitation END) AS precipitation
  FROM rain_daily GROUP BY station_id, date),
t AS (SELECT station_id, quantile_cont(precipitation, 0.95) AS threshold
      FROM rain WHERE precipitation IS NOT NULL GROUP BY station_id)
SELECT r.station_id, r.date, r.precipitation, t.threshold
FROM rain r JOIN t USING (station_id) WHERE r.precipitation > t.threshold
