-- Hazen box statistics of catchment area per drainage division.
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
v AS (SELECT drainage_division, catchment_area AS x FROM site WHERE drainage_division IS NOT NULL AND catchment_area IS NOT NULL),
r AS (SELECT drainage_division, x, row_number() OVER (PARTITION BY drainage_division ORDER BY x) AS i FROM v),
h0 AS (SELECT drainage_division, count(*) AS n FROM v GROUP BY drainage_division),
h AS (SELECT drainage_division, n, least(greatest(n * 0.25 + 0.5, 1), n) AS h1, least(greatest(n * 0.5 + 0.5, 1), n) AS h2, least(greatest(n * 0.75 + 0.5, 1), n) AS h3 FROM h0),
e AS (SELECT h.drainage_division, h.n, h.h1, h.h2, h.h3,
             max(CASE WHEN i = floor(h1) THEN x END) AS a1, max(CASE WHEN i = least(ceil(h1), n) THEN x END) AS b1,
             max(CASE WHEN i = floor(h2) THEN x END) AS a2, max(CASE WHEN i = least(ceil(h2), n) THEN x END) AS b2,
             max(CASE WHEN i = floor(h3) THEN x END) AS a3, max(CASE WHEN i = least(ceil(h3), n) THEN x END) AS b3,
             min(x) AS mn, max(x) AS mx
      FROM h JOIN r USING (drainage_division) GROUP BY ALL),
q AS (SELECT drainage_division, n, mn, mx, a1 + (h1 - floor(h1)) * (b1 - a1) AS q1, a2 + (h2 - floor(h2)) * (b2 - a2) AS median,
             a3 + (h3 - floor(h3)) * (b3 - a3) AS q3 FROM e),
w AS (SELECT q.drainage_division, min(CASE WHEN v.x >= q1 - 1.5 * (q3 - q1) THEN v.x END) AS wl,
             max(CASE WHEN v.x <= q3 + 1.5 * (q3 - q1) THEN v.x END) AS wh 
      FROM q JOIN v USING (drainage_division) GROUP BY q.drainage_division)
SELECT drainage_division, n, mn AS min, q1, median, q3, mx AS max, least(q1, wl) AS whisker_lo, greatest(q3, wh) AS whisker_hi 
FROM q JOIN w USING (drainage_division)
