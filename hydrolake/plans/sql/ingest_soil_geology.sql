-- The geology and soils table as stored.
SELECT station_id, geol_prim, unconsoldted, igneous, silicsed, carbnatesed, othersed, metamorph, sedvolc,
       oldrock, claya, sanda, ksat, solum_thickness
FROM soil_geology
