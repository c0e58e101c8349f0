-- One row per site: attributes, indices, soils, and the days and means of its three daily series.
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
tmax AS (
  SELECT station_id, date, max(tmax) AS tmax FROM tmax_daily
  WHERE tmax IS NOT NULL AND NOT isnan(tmax) AND tmax <> -99.99 GROUP BY ALL),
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
f AS (SELECT station_id, count(*) AS n, avg(streamflow) AS m FROM cur GROUP BY ALL),
r AS (SELECT station_id, count(*) AS n, avg(precipitation) AS m FROM rain GROUP BY ALL),
t AS (SELECT station_id, count(*) AS n, avg(tmax) AS m FROM tmax GROUP BY ALL)
SELECT s.station_id, s.station_name, s.state_outlet, s.catchment_area, s.sig_mag_BFI, c.aridity, c.p_seasonality,
       g.geol_prim, g.claya, g.sanda, g.ksat, coalesce(f.n, 0) AS flow_days, f.m AS mean_flow,
       coalesce(r.n, 0) AS rain_days, r.m AS mean_rain, coalesce(t.n, 0) AS tmax_days, t.m AS mean_tmax
FROM site s LEFT JOIN climate_indices c ON c.ID = s.station_id LEFT JOIN soil_geology g ON g.station_id = s.station_id
LEFT JOIN f ON f.station_id = s.station_id LEFT JOIN r ON r.station_id = s.station_id
LEFT JOIN t ON t.station_id = s.station_id
