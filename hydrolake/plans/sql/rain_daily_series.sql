-- Daily rain per station-day in date order, with name and state (ID and 'Unknown' without a site).
WITH site AS (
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
rain AS (
  SELECT station_id, date,
         max(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99
                  THEN precipitation END) AS precipitation
  FROM rain_daily GROUP BY station_id, date)
SELECT r.station_id, r.date, r.precipitation,
       CAST(row_number() OVER (PARTITION BY r.station_id ORDER BY r.date) AS INTEGER) AS seq,
       CASE WHEN s.station_id IS NULL THEN r.station_id ELSE s.station_name END AS station_name,
       CASE WHEN s.station_id IS NULL THEN 'Unknown' ELSE s.state_outlet END AS state_outlet
FROM rain r LEFT JOIN site s USING (station_id)
