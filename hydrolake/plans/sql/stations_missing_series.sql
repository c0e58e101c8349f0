-- Sites lacking valid flow, rain or tmax.
WITH s AS (SELECT DISTINCT station_id FROM gauge_sites),
f AS (SELECT DISTINCT station_id FROM flow_daily
      WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99),
r AS (SELECT DISTINCT station_id FROM rain_daily
      WHERE precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99),
t AS (SELECT DISTINCT station_id FROM tmax_daily WHERE tmax IS NOT NULL AND NOT isnan(tmax) AND tmax <> -99.99),
j AS (SELECT s.station_id, f.station_id IS NOT NULL AS has_flow, r.station_id IS NOT NULL AS has_rain,
             t.station_id IS NOT NULL AS has_tmax
      FROM s LEFT JOIN f USING (station_id) LEFT JOIN r USING (station_id) LEFT JOIN t USING (station_id))
SELECT * FROM j WHERE NOT (has_flow AND has_rain AND has_tmax)
