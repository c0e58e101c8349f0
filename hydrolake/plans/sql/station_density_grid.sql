-- Sites and total catchment area per one-degree cell.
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
    FROM gauge_sites) WHERE rn = 1)
SELECT CAST(floor(lat_outlet / 1.0) AS INTEGER) AS cell_lat, CAST(floor(long_outlet / 1.0) AS INTEGER) AS cell_lon,
       count(*) AS n, sum(coalesce(catchment_area, 0.0)) AS area
FROM site WHERE lat_outlet IS NOT NULL AND long_outlet IS NOT NULL
GROUP BY 1, 2
