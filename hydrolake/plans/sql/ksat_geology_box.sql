-- Hazen box statistics of ksat per geology class.
WITH v AS (SELECT geol_prim, ksat AS x FROM soil_geology WHERE geol_prim IS NOT NULL AND ksat IS NOT NULL),
r AS (SELECT geol_prim, x, row_number() OVER (PARTITION BY geol_prim ORDER BY x) AS i FROM v),
h0 AS (SELECT geol_prim, count(*) AS n FROM v GROUP BY geol_prim),
h AS (SELECT geol_prim, n, least(greatest(n * 0.25 + 0.5, 1), n) AS h1, least(greatest(n * 0.5 + 0.5, 1), n) AS h2, least(greatest(n * 0.75 + 0.5, 1), n) AS h3 FROM h0),
e AS (SELECT h.geol_prim, h.n, h.h1, h.h2, h.h3,
             max(CASE WHEN i = floor(h1) THEN x END) AS a1, max(CASE WHEN i = least(ceil(h1), n) THEN x END) AS b1,
             max(CASE WHEN i = floor(h2) THEN x END) AS a2, max(CASE WHEN i = least(ceil(h2), n) THEN x END) AS b2,
             max(CASE WHEN i = floor(h3) THEN x END) AS a3, max(CASE WHEN i = least(ceil(h3), n) THEN x END) AS b3,
             min(x) AS mn, max(x) AS mx
      FROM h JOIN r USING (geol_prim) GROUP BY ALL),
q AS (SELECT geol_prim, n, mn, mx, a1 + (h1 - floor(h1)) * (b1 - a1) AS q1, a2 + (h2 - floor(h2)) * (b2 - a2) AS median,
             a3 + (h3 - floor(h3)) * (b3 - a3) AS q3 FROM e),
w AS (SELECT q.geol_prim, min(CASE WHEN v.x >= q1 - 1.5 * (q3 - q1) THEN v.x END) AS wl,
             max(CASE WHEN v.x <= q3 + 1.5 * (q3 - q1) THEN v.x END) AS wh 
      FROM q JOIN v USING (geol_prim) GROUP BY q.geol_prim)
SELECT geol_prim, n, mn AS min, q1, median, q3, mx AS max, least(q1, wl) AS whisker_lo, greatest(q3, wh) AS whisker_hi 
FROM q JOIN w USING (geol_prim)
