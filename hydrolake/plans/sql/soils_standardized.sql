-- Zero-filled soil features as z-scores over all rows (population deviation; constant gives 0).
WITH f AS (SELECT station_id,
  coalesce(unconsoldted, 0.0) AS unconsoldted,
  coalesce(igneous, 0.0) AS igneous,
  coalesce(silicsed, 0.0) AS silicsed,
  coalesce(carbnatesed, 0.0) AS carbnatesed,
  coalesce(othersed, 0.0) AS othersed,
  coalesce(metamorph, 0.0) AS metamorph,
  coalesce(sedvolc, 0.0) AS sedvolc,
  coalesce(oldrock, 0.0) AS oldrock,
  coalesce(claya, 0.0) AS claya,
  coalesce(sanda, 0.0) AS sanda,
  coalesce(ksat, 0.0) AS ksat,
  coalesce(solum_thickness, 0.0) AS solum_thickness FROM soil_geology),
st AS (SELECT
  avg(unconsoldted) AS mu_unconsoldted, stddev_pop(unconsoldted) AS sd_unconsoldted,
  avg(igneous) AS mu_igneous, stddev_pop(igneous) AS sd_igneous,
  avg(silicsed) AS mu_silicsed, stddev_pop(silicsed) AS sd_silicsed,
  avg(carbnatesed) AS mu_carbnatesed, stddev_pop(carbnatesed) AS sd_carbnatesed,
  avg(othersed) AS mu_othersed, stddev_pop(othersed) AS sd_othersed,
  avg(metamorph) AS mu_metamorph, stddev_pop(metamorph) AS sd_metamorph,
  avg(sedvolc) AS mu_sedvolc, stddev_pop(sedvolc) AS sd_sedvolc,
  avg(oldrock) AS mu_oldrock, stddev_pop(oldrock) AS sd_oldrock,
  avg(claya) AS mu_claya, stddev_pop(claya) AS sd_claya,
  avg(sanda) AS mu_sanda, stddev_pop(sanda) AS sd_sanda,
  avg(ksat) AS mu_ksat, stddev_pop(ksat) AS sd_ksat,
  avg(solum_thickness) AS mu_solum_thickness, stddev_pop(solum_thickness) AS sd_solum_thickness FROM f)
SELECT station_id,
  (unconsoldted - mu_unconsoldted) / CASE WHEN sd_unconsoldted = 0 OR sd_unconsoldted IS NULL THEN 1.0 ELSE sd_unconsoldted END AS unconsoldted,
  (igneous - mu_igneous) / CASE WHEN sd_igneous = 0 OR sd_igneous IS NULL THEN 1.0 ELSE sd_igneous END AS igneous,
  (silicsed - mu_silicsed) / CASE WHEN sd_silicsed = 0 OR sd_silicsed IS NULL THEN 1.0 ELSE sd_silicsed END AS silicsed,
  (carbnatesed - mu_carbnatesed) / CASE WHEN sd_carbnatesed = 0 OR sd_carbnatesed IS NULL THEN 1.0 ELSE sd_carbnatesed END AS carbnatesed,
  (othersed - mu_othersed) / CASE WHEN sd_othersed = 0 OR sd_othersed IS NULL THEN 1.0 ELSE sd_othersed END AS othersed,
  (metamorph - mu_metamorph) / CASE WHEN sd_metamorph = 0 OR sd_metamorph IS NULL THEN 1.0 ELSE sd_metamorph END AS metamorph,
  (sedvolc - mu_sedvolc) / CASE WHEN sd_sedvolc = 0 OR sd_sedvolc IS NULL THEN 1.0 ELSE sd_sedvolc END AS sedvolc,
  (oldrock - mu_oldrock) / CASE WHEN sd_oldrock = 0 OR sd_oldrock IS NULL THEN 1.0 ELSE sd_oldrock END AS oldrock,
  (claya - mu_claya) / CASE WHEN sd_claya = 0 OR sd_claya IS NULL THEN 1.0 ELSE sd_claya END AS claya,
  (sanda - mu_sanda) / CASE WHEN sd_sanda = 0 OR sd_sanda IS NULL THEN 1.0 ELSE sd_sanda END AS sanda,
  (ksat - mu_ksat) / CASE WHEN sd_ksat = 0 OR sd_ksat IS NULL THEN 1.0 ELSE sd_ksat END AS ksat,
  (solum_thickness - mu_solum_thickness) / CASE WHEN sd_solum_thickness = 0 OR sd_solum_thickness IS NULL THEN 1.0 ELSE sd_solum_thickness END AS solum_thickness
FROM f, st
