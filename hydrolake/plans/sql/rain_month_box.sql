-- Hazen box statistics of daily rain per station and calendar month.
WITH rain AS (
  SELECT station_id, date,
         max(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99
                  THEN precipitation END) AS precipitation
  FROM rain_daily GROUP BY station_id, date),
v0 AS (SELECT station_id, CAST(month(date) AS INTEGER) AS month, precipitation AS x FROM rain WHERE precipitation IS NOT NULL),
v AS (SELECT station_id || '|' || CAST(month AS VARCHAR) AS g, station_id, month, x FROM v0),
r AS (SELECT g, x, row_number() OVER (PARTITION BY g ORDER BY x) AS i FROM v),
h0 AS (SELECT g, count(*) AS n FROM v GROUP BY g),
h AS (SELECT g, n, least(greatest(n * 0.25 + 0.5, 1), n) AS h1, least(greatest(n * 0.5 + 0.5, 1), n) AS h2, least(greatest(n * 0.75 + 0.5, 1), n) AS h3 FROM h0),
e AS (SELECT h.g, h.n, h.h1, h.h2, h.h3,
             max(CASE WHEN i = floor(h1) THEN x END) AS a1, max(CASE WHEN i = least(ceil(h1), n) THEN x END) AS b1,
             max(CASE WHEN i = floor(h2) THEN x END) AS a2, max(CASE WHEN i = least(ceil(h2), n) THEN x END) AS b2,
             max(CASE WHEN i = floor(h3) THEN x END) AS a3, max(CASE WHEN i = least(ceil(h3), n) THEN x END) AS b3,
             min(x) AS mn, max(x) AS mx
      FROM h JOIN r USING (g) GROUP BY ALL),
q AS (SELECT g, n, mn, mx, a1 + (h1 - floor(h1)) * (b1 - a1) AS q1, a2 + (h2 - floor(h2)) * (b2 - a2) AS median,
             a3 + (h3 - floor(h3)) * (b3 - a3) AS q3 FROM e),
w AS (SELECT q.g, min(CASE WHEN v.x >= q1 - 1.5 * (q3 - q1) THEN v.x END) AS wl,
             max(CASE WHEN v.x <= q3 + 1.5 * (q3 - q1) THEN v.x END) AS wh 
      FROM q JOIN v USING (g) GROUP BY q.g)
SELECT split_part(g, '|', 1) AS station_id, CAST(split_part(g, '|', 2) AS INTEGER) AS month, n, mn AS min, q1, median, q3, mx AS max, least(q1, wl) AS whisker_lo, greatest(q3, wh) AS whisker_hi 
FROM q JOIN w USING (g)
