-- Mean share of each lithology class per geology class.
WITH m AS (
  SELECT geol_prim, avg(unconsoldted) AS unconsoldted, avg(igneous) AS igneous, avg(silicsed) AS silicsed,
         avg(carbnatesed) AS carbnatesed, avg(othersed) AS othersed, avg(metamorph) AS metamorph,
         avg(sedvolc) AS sedvolc, avg(oldrock) AS oldrock
  FROM soil_geology WHERE geol_prim IS NOT NULL GROUP BY geol_prim)
SELECT geol_prim, proportion, mean_share FROM m
UNPIVOT INCLUDE NULLS (mean_share FOR proportion IN
  (unconsoldted, igneous, silicsed, carbnatesed, othersed, metamorph, sedvolc, oldrock))
