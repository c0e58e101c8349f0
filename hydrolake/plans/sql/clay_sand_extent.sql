-- Axis ranges of the clay-sand scatter: 0 to 1.05 x the largest value.
SELECT 0.0 AS clay_lo, 1.05 * max(claya) AS clay_hi, 0.0 AS sand_lo, 1.05 * max(sanda) AS sand_hi,
       count(*) AS n_points
FROM soil_geology WHERE claya IS NOT NULL AND sanda IS NOT NULL AND geol_prim IS NOT NULL
