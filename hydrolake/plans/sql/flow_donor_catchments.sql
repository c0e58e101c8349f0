-- The five gauged catchments at the smallest distance between soil z-scores, per ungauged catchment.
WITH long AS (
  SELECT station_id, feature, CASE WHEN isnan(value) THEN 0.0 ELSE value END AS value
  FROM (SELECT station_id, coalesce(unconsoldted, 0.0) AS unconsoldted, coalesce(igneous, 0.0) AS igneous, coalesce(silicsed, 0.0) AS silicsed, coalesce(carbnatesed, 0.0) AS carbnatesed, coalesce(othersed, 0.0) AS othersed, coalesce(metamorph, 0.0) AS metamorph, coalesce(sedvolc, 0.0) AS sedvolc, coalesce(oldrock, 0.0) AS oldrock, coalesce(claya, 0.0) AS claya, coalesce(sanda, 0.0) AS sanda, coalesce(ksat, 0.0) AS ksat, coalesce(solum_thickness, 0.0) AS solum_thickness FROM soil_geology)
  UNPIVOT (value FOR feature IN (unconsoldted, igneous, silicsed, carbnatesed, othersed, metamorph, sedvolc, oldrock, claya, sanda, ksat, solum_thickness))),
z AS (
  SELECT station_id, feature,
         (value - avg(value) OVER w) / CASE WHEN stddev_pop(value) OVER w = 0 THEN 1.0 ELSE stddev_pop(value) OVER w END AS z
  FROM long WINDOW w AS (PARTITION BY feature)),
gauged AS (
  SELECT DISTINCT station_id FROM flow_daily
  WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99),
pairs AS (
  SELECT a.station_id, b.station_id AS donor_id, sqrt(sum((a.z - b.z) * (a.z - b.z))) AS distance
  FROM z a JOIN z b USING (feature)
  WHERE a.station_id NOT IN (FROM gauged) AND b.station_id IN (FROM gauged)
  GROUP BY ALL),
ranked AS (
  SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance, donor_id) AS INTEGER) AS rank,
         donor_id, distance FROM pairs)
SELECT * FROM ranked WHERE rank <= 5
