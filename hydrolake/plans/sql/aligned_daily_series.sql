-- Station-days with valid current flow, rain and tmax.
WITH cur AS (
  SELECT station_id, date, streamflow, loaded_at, versions FROM (
    SELECT station_id, date, loaded_at,
           CASE WHEN streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99 THEN streamflow END
             AS streamflow,
           count(*) OVER (PARTITION BY station_id, date) AS versions,
           row_number() OVER (
             PARTITION BY station_id, date
             ORDER BY loaded_at DESC,
                      (streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99) DESC,
                      CASE WHEN streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
                           THEN streamflow END DESC NULLS LAST) AS rn
    FROM flow_daily) WHERE rn = 1),
rain AS (
  SELECT station_id, date,
         max(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99
                  THEN precipitation END) AS precipitation
  FROM rain_daily GROUP BY station_id, date),
tx AS (
  SELECT station_id, date,
         max(CASE WHEN tmax IS NOT NULL AND NOT isnan(tmax) AND tmax <> -99.99 THEN tmax END) AS tmax
  FROM tmax_daily GROUP BY station_id, date),
al AS (
  SELECT cur.station_id, cur.date, cur.streamflow, rain.precipitation, tx.tmax
  FROM cur JOIN rain USING (station_id, date) JOIN tx USING (station_id, date)
  WHERE cur.streamflow IS NOT NULL AND rain.precipitation IS NOT NULL AND tx.tmax IS NOT NULL)
SELECT * FROM al
