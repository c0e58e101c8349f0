-- Additive decomposition on the gap-keeping calendar, seasons by calendar month.
WITH m AS (
  SELECT station_id, last_day(date) AS month_end, avg(streamflow) AS x
  FROM flow_daily
  WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
  GROUP BY station_id, last_day(date)),
s AS (SELECT station_id, min(month_end) AS f, max(month_end) AS l FROM m GROUP BY station_id),
cal AS (
  SELECT station_id, last_day(CAST(g AS DATE)) AS month_end
  FROM (SELECT station_id,
               unnest(generate_series(CAST(date_trunc('month', f) AS TIMESTAMP),
                                      CAST(date_trunc('month', l) AS TIMESTAMP), INTERVAL 1 MONTH)) AS g
        FROM s)),
dm AS (SELECT c.station_id, c.month_end, m.x FROM cal c LEFT JOIN m USING (station_id, month_end)),
a AS (
  SELECT station_id, month_end, x,
         row_number() OVER (PARTITION BY station_id ORDER BY month_end) - 1 AS i,
         count(*) OVER (PARTITION BY station_id) AS n,
         count(x) OVER (PARTITION BY station_id ORDER BY month_end ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS k,
         (sum(x) OVER (PARTITION BY station_id ORDER BY month_end ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
          - 0.5 * (lag(x, 6) OVER (PARTITION BY station_id ORDER BY month_end)
                   + lead(x, 6) OVER (PARTITION BY station_id ORDER BY month_end))) / 12.0 AS t
  FROM dm),
b AS (SELECT *, CASE WHEN i >= 6 AND i <= n - 7 AND k = 13 THEN t END AS trend,
             month(month_end) - 1 AS slot FROM a),
c AS (SELECT station_id, slot, avg(x - trend) AS sm FROM b GROUP BY station_id, slot),
d AS (SELECT station_id, avg(sm) AS mm, count(sm) AS good, count(*) AS slots FROM c GROUP BY station_id),
o AS (SELECT b.*, c.sm, d.mm, (b.n >= 24 AND d.good = 12 AND d.slots = 12) AS ok
      FROM b JOIN c USING (station_id, slot) JOIN d USING (station_id))
SELECT station_id, month_end, x AS observed,
       CASE WHEN ok THEN trend END AS trend,
       CASE WHEN ok THEN sm - mm END AS seasonal,
       CASE WHEN ok THEN x - trend - (sm - mm) END AS resid
FROM o
