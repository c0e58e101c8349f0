-- Classical additive decomposition, period 12, seasons by position.
WITH m AS (
  SELECT station_id, last_day(date) AS month_end, avg(streamflow) AS x
  FROM flow_daily
  WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
  GROUP BY station_id, last_day(date)),
a AS (
  SELECT station_id, month_end, x,
         row_number() OVER (PARTITION BY station_id ORDER BY month_end) - 1 AS i,
         count(*) OVER (PARTITION BY station_id) AS n,
         (sum(x) OVER (PARTITION BY station_id ORDER BY month_end ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
          - 0.5 * (lag(x, 6) OVER (PARTITION BY station_id ORDER BY month_end)
                   + lead(x, 6) OVER (PARTITION BY station_id ORDER BY month_end))) / 12.0 AS t
  FROM m),
b AS (SELECT *, CASE WHEN i >= 6 AND i <= n - 7 THEN t END AS trend, i % 12 AS slot FROM a),
c AS (SELECT station_id, slot, avg(x - trend) AS sm FROM b GROUP BY station_id, slot),
d AS (SELECT station_id, avg(sm) AS mm FROM c GROUP BY station_id)
SELECT b.station_id, b.month_end, b.x AS observed,
       CASE WHEN n >= 24 THEN trend END AS trend,
       CASE WHEN n >= 24 THEN c.sm - d.mm END AS seasonal,
       CASE WHEN n >= 24 THEN x - trend - (c.sm - d.mm) END AS resid
FROM b JOIN c USING (station_id, slot) JOIN d USING (station_id)
