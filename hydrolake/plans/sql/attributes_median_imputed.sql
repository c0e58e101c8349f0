-- Site attributes with nulls replaced by each column's median over sites.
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
md AS (SELECT median(catchment_area) a1, median(elev_mean) a2, median(slope_mean) a3, median(forest_fac) a4,
              median(distupdamw) a5, median(impound_fac) a6, median(settlement_fac) a7, median(p_mean) a8,
              median(pet_mean) a9, median(runoff_ratio) a10, median(sig_mag_Q_mean) a11, median(sig_mag_BFI) a12
       FROM site)
SELECT station_id, coalesce(catchment_area, a1) AS catchment_area, coalesce(elev_mean, a2) AS elev_mean,
       coalesce(slope_mean, a3) AS slope_mean, coalesce(forest_fac, a4) AS forest_fac,
       coalesce(distupdamw, a5) AS distupdamw, coalesce(impound_fac, a6) AS impound_fac,
       coalesce(settlement_fac, a7) AS settlement_fac, coalesce(p_mean, a8) AS p_mean,
       coalesce(pet_mean, a9) AS pet_mean, coalesce(runoff_ratio, a10) AS runoff_ratio,
       coalesce(sig_mag_Q_mean, a11) AS sig_mag_Q_mean, coalesce(sig_mag_BFI, a12) AS sig_mag_BFI
FROM site, md
