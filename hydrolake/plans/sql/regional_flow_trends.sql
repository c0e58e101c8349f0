-- Seasonal Mann-Kendall test per drainage division, from all pairs of months in one slot.
WITH monthly AS (
  SELECT station_id, last_day(date) AS month_end, avg(streamflow) AS streamflow
  FROM flow_daily WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
  GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY month_end) - 1 AS i FROM monthly),
pairs AS (
  SELECT a.station_id, sum(sign(b.streamflow - a.streamflow)) AS s
  FROM placed a JOIN placed b ON a.station_id = b.station_id AND a.i % 12 = b.i % 12 AND a.i < b.i GROUP BY ALL),
ties AS (SELECT station_id, i % 12 AS slot, count(*) AS t FROM placed GROUP BY station_id, slot, streamflow),
slots AS (
  SELECT station_id, slot, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM ties GROUP BY ALL),
variances AS (
  SELECT station_id, sum(n * (n - 1) * (2 * n + 5) - tied) / 18.0 AS var_s FROM slots GROUP BY ALL),
sites AS (
  SELECT station_id, drainage_division FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY station_name NULLS LAST, state_outlet NULLS LAST,
      drainage_division NULLS LAST) AS place FROM gauge_sites) WHERE place = 1 AND drainage_division IS NOT NULL),
stations AS (
  SELECT drainage_division, coalesce(s, 0) AS s, var_s,
         CASE WHEN coalesce(s, 0) = 0 OR var_s <= 0 THEN 0 ELSE (s - sign(s)) / sqrt(var_s) END AS z
  FROM variances LEFT JOIN pairs USING (station_id) JOIN sites USING (station_id)),
regions AS (
  SELECT drainage_division, count(*) AS n_stations, count(*) FILTER (z > 1.959964) AS n_increasing,
         count(*) FILTER (z < -1.959964) AS n_decreasing, CAST(sum(s) AS DOUBLE) AS s, CAST(sum(var_s) AS DOUBLE) AS var_s
  FROM stations GROUP BY ALL),
tested AS (
  SELECT *, CASE WHEN s = 0 OR var_s <= 0 THEN 0.0 ELSE (s - sign(s)) / sqrt(var_s) END AS z FROM regions)
SELECT *, CASE WHEN z > 1.959964 THEN 'increasing' WHEN z < -1.959964 THEN 'decreasing' ELSE 'no trend' END AS trend
FROM tested
