-- Area spread to cells within Chebyshev distance 1, weight falling linearly.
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
p AS (SELECT CAST(floor(lat_outlet / 1.0) AS INTEGER) AS cy, CAST(floor(long_outlet / 1.0) AS INTEGER) AS cx,
             coalesce(catchment_area, 0.0) AS a
      FROM site WHERE lat_outlet IS NOT NULL AND long_outlet IS NOT NULL),
o AS (SELECT dy, dx FROM range(-1, 2) t1(dy), range(-1, 2) t2(dx))
SELECT CAST(cy + dy AS INTEGER) AS cell_lat, CAST(cx + dx AS INTEGER) AS cell_lon, count(*) AS n,
       sum(a * (1.0 - greatest(abs(dy), abs(dx)) / 2.0)) AS area
FROM p, o GROUP BY 1, 2
