-- Yearly rain and runoff depth over the days with both current flow and rain.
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
site AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_id
      ORDER BY station_name ASC NULLS LAST, state_outlet ASC NULLS LAST, drainage_division ASC NULLS LAST,
               lat_outlet ASC NULLS LAST, long_outlet ASC NULLS LAST, catchment_area ASC NULLS LAST,
               elev_mean ASC NULLS LAST, slope_mean ASC NULLS LAST, forest_fac ASC NULLS LAST,
               distupdamw ASC NULLS LAST, impound_fac ASC NULLS LAST, settlement_fac ASC NULLS LAST,
               p_mean ASC NULLS LAST, pet_mean ASC NULLS LAST, runoff_ratio ASC NULLS LAST,
               sig_mag_Q_mean ASC NULLS LAST, sig_mag_BFI ASC NULLS LAST) AS rn
    FROM gauge_sites) WHERE rn = 1),
yearly AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days, sum(precipitation) AS rain_mm,
         sum(streamflow) AS ml
  FROM cur JOIN rain USING (station_id, date) GROUP BY ALL),
depth AS (
  SELECT y.*, CASE WHEN catchment_area > 0 AND NOT isnan(catchment_area) THEN ml / catchment_area END AS flow_mm
  FROM yearly y LEFT JOIN site USING (station_id))
SELECT station_id, year, n_days, rain_mm, flow_mm, CASE WHEN rain_mm <> 0 THEN flow_mm / rain_mm END AS runoff_ratio
FROM depth
