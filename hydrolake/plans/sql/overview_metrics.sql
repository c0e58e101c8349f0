-- Headline figures of the data set.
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
s AS (SELECT count(*) AS n_catchments, sum(catchment_area) AS total_area, avg(catchment_area) AS mean_area,
             count(DISTINCT state_outlet) AS n_states FROM site),
f AS (SELECT avg(streamflow) AS mean_flow, CAST(min(year(date)) AS INTEGER) AS first_year,
             CAST(max(year(date)) AS INTEGER) AS last_year
      FROM flow_daily WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99),
r AS (SELECT sum(p) AS total_precipitation FROM (
        SELECT station_id, date, max(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation)
                                             AND precipitation <> -99.99 THEN precipitation END) AS p
        FROM rain_daily GROUP BY station_id, date))
SELECT n_catchments, total_area, mean_area, n_states, mean_flow, total_precipitation, first_year, last_year
FROM s, f, r
