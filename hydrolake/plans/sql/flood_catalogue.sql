-- Runs of days above the station's 0.95 quantile of flow, with the rain from three days before to the peak.
WITH cur AS (
  SELECT station_id, date, streamflow FROM (
    SELECT station_id, date, loaded_at,
           CASE WHEN isnan(streamflow) OR streamflow = -99.99 THEN NULL ELSE streamflow END AS streamflow,
           row_number() OVER (
             PARTITION BY station_id, date
             ORDER BY loaded_at DESC,
                      CASE WHEN isnan(streamflow) OR streamflow = -99.99 THEN NULL ELSE streamflow END
                        DESC NULLS LAST) AS rn
    FROM flow_daily) WHERE rn = 1 AND streamflow IS NOT NULL),
rain AS (
  SELECT station_id, date, max(precipitation) AS precipitation FROM rain_daily
  WHERE precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99 GROUP BY ALL),
high AS (
  SELECT station_id, date, streamflow,
         date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS run
  FROM cur JOIN (SELECT station_id, quantile_cont(streamflow, 0.95) AS level FROM cur GROUP BY ALL) USING (station_id)
  WHERE streamflow > level),
flood AS (
  SELECT station_id, min(date) AS start_date, max(date) AS end_date,
         first(date ORDER BY streamflow DESC, date) AS peak_date, max(streamflow) AS peak_flow,
         sum(streamflow) AS volume_ml
  FROM high GROUP BY station_id, run)
SELECT f.*, sum(precipitation) AS rain_mm, count(precipitation) AS n_rain_days
FROM flood f LEFT JOIN rain r
  ON r.station_id = f.station_id AND r.date BETWEEN f.start_date - 3 AND f.peak_date
GROUP BY ALL
